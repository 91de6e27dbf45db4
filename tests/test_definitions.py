"""Compare each job's output with its reference SQL definition, run on a separate engine."""

import pytest

from haulwatt.catalog import discover_jobs
from tests.support import DEFINITIONS, assert_same_table, run_sql

JOBS = discover_jobs()


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_sql_definition(
    spark, side_by_side, sample_dir, awkward_dir, tables, name
):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    result = side_by_side(
        lambda tables, name: JOBS[name](spark, data_dirs[tables]).toArrow()
    )
    expected = run_sql(data_dirs[tables], DEFINITIONS[name])
    assert expected.num_rows > 0, "an empty result would prove nothing"
    assert_same_table(result, expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, side_by_side, empty_dir, name):
    result = side_by_side(lambda name: JOBS[name](spark, empty_dir).toArrow())
    if name in DEFINITIONS:
        assert_same_table(result, run_sql(empty_dir, DEFINITIONS[name]))
    elif name == "refresh_lakehouse":
        assert (
            set(result["rows_after"].to_pylist())
            == set(result["total_after"].to_pylist())
            == {0}
        )
    else:
        assert result.num_rows == 0
