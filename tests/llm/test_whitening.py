import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatt.llm import jobs, spectrum, whitening
from tests.llm.corpus import make_df
from tests.support import records, values


def with_eigenvalues(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def embeddings(vectors):
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


def test_pivots_count_eigenvalues_above_shift():
    solver = spectrum.Spectrum(with_eigenvalues([0.4, 0.25, 0.25, 0.1, 0.0]))
    assert [solver.count_above(shift) for shift in (0.5, 0.3, 0.2, 0.05, -0.1)] == [
        0,
        1,
        3,
        4,
        5,
    ]
    low, high = solver.isolate(4)
    assert 0 < low < 0.1 < high < 0.25
    assert [k for k in range(1, 6) if solver.certifies(k, 0.25)] == [2, 3]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([0, 1e-6, 1, 1, 1 + 1e-14, 1 + 1e-9, 1.001, 2, 300]),
        min_size=1,
        max_size=12,
    ),
    st.none() | st.integers(0, 999),
)
def test_eigenpairs_are_ordered_with_ties_and_rank_deficiency(eigenvalues, seed):
    matrix = (
        np.diag(eigenvalues).astype(float)
        if seed is None
        else with_eigenvalues(eigenvalues, seed)
    )
    top_eigenvalues, eigenvectors = spectrum.leading_eigenpairs(matrix, 6)
    tolerance = 1e-13 * sum(eigenvalues)
    assert top_eigenvalues == pytest.approx(
        sorted(filter(None, eigenvalues), reverse=True)[:6], rel=0, abs=tolerance
    )
    assert np.allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(top_eigenvalues)), rtol=0, atol=1e-13
    )
    assert np.allclose(
        eigenvectors @ matrix,
        top_eigenvalues[:, None] * eigenvectors,
        rtol=0,
        atol=tolerance,
    )


def test_isolated_eigenvalue_converges_in_few_solves(monkeypatch):
    solve_calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    spectrum.leading_eigenpairs(with_eigenvalues(np.linspace(1, 2, 200)), 4)
    assert len(solve_calls) <= 4 * 7


def brute_force_whitening(rows):
    """Compute the expected output rows using exact integer arithmetic and a dense eigensolver."""
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in rows
        if row["embedding"] is not None
    ]
    finite = [
        (vec_id, vector)
        for vec_id, vector in vectors
        if all(c is not None and math.isfinite(c) for c in vector)
    ]
    quantized = [
        (vec_id, tuple(math.floor(256 * c) for c in vector))
        for vec_id, vector in finite
    ]
    distinct_vectors = list({x for _, x in quantized})
    n = len(distinct_vectors)
    sums = [sum(column) for column in zip(*distinct_vectors)]

    def centre_and_scale(x):
        return [n * entry - column_sum for entry, column_sum in zip(x, sums)]

    centred = np.array([centre_and_scale(x) for x in distinct_vectors]) / n
    eigenvalues, components = np.linalg.eigh(centred.T @ centred / n)
    expected = []
    for k in range(1, min(4, len(sums)) + 1):
        eigenvalue, component = eigenvalues[-k], components[:, -k]
        component = (
            component
            * np.sign(component[np.abs(component).argmax()])
            / n
            / math.sqrt(eigenvalue)
        )
        variance_ratio = eigenvalue / eigenvalues.sum()
        expected += [
            (
                i,
                k,
                n,
                sum(d * d for d in centre_and_scale(x)),
                centre_and_scale(x) @ component,
                variance_ratio,
            )
            for i, x in quantized
        ]
    return expected


def make_edge_case_embeddings(mean):
    vectors = (
        mean + np.random.default_rng(1).standard_normal((60, 6)) * [1, 2, 3, 4, 5, 0]
    ).tolist()
    invalid_vectors = [
        None,
        *([value, 0, 0, 0, 0, 0] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = embeddings([*vectors, *[vectors[0]] * 40, *invalid_vectors])
    return [*rows, rows[1], rows[2] | {"vec_id": None}]


@pytest.mark.parametrize("tables", ["odd", "far from zero", "two dimensions", "sample"])
def test_job_matches_brute_force(spark, side_by_side, corpus, sample_dir, tables):
    data_dirs = {
        "odd": corpus(embeddings=make_edge_case_embeddings(0)),
        "far from zero": corpus(embeddings=make_edge_case_embeddings(4e6)),
        "two dimensions": corpus(
            embeddings=embeddings([[0, 0], [-0.0, 0.001], [1, 3], [-2, 1]])
        ),
        "sample": sample_dir,
    }
    actual = side_by_side(
        lambda tables: records(jobs.whitened_embeddings(spark, data_dirs[tables]))
    )
    expected = brute_force_whitening(
        records(spark.read.parquet(f"{data_dirs[tables]}/embeddings.parquet"))
    )
    [error] = {row.pop("identity_error") for row in actual}
    assert error < 1e-10 and len(actual) == len(expected)
    for row, expected_row in zip(
        sorted((tuple(row.values()) for row in actual), key=str),
        sorted(expected, key=str),
    ):
        assert row[:4] == expected_row[:4] and row[4:] == pytest.approx(
            expected_row[4:], abs=1e-10
        )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], []),
        ([None, [math.nan]], []),
        ([[], []], []),
        ([[1, 2], [1, 2]], []),
        ([[0, 0, 0], [1, 2, 3], [2, 4, 6]], [1] * 3),
        ([[1, 0], [-1], [0, 1], [0, -1], []], [1] * 5 + [2] * 5),
        ([[3e38], [-3e38]], [1] * 2),
    ],
)
def test_excludes_zero_variance_components(
    spark, side_by_side, corpus, vectors, components
):
    def run_whitening(vectors, components):
        return records(
            jobs.whitened_embeddings(spark, corpus(embeddings=embeddings(vectors)))
        )

    result = side_by_side(run_whitening)
    assert sorted(row["component"] for row in result) == components
    assert all(row["identity_error"] < 1e-12 for row in result)


def test_fitted_model_whitens_unseen_vectors_and_preserves_columns(spark):
    model = whitening.fit_whitening(
        make_df(
            spark, embeddings([[1, 5], [5, 5], [5, 5]]), "embeddings", clashing=True
        )
    )
    unseen_df = make_df(
        spark, embeddings([[7, 0, 9], None]), "embeddings", clashing=True
    )
    result = whitening.whiten(unseen_df, model).withColumn(
        "deviation", whitening.deviation(model.moments)
    )
    assert values(result, "whitened", "deviation", "row") == [
        ([pytest.approx(2)], 4 * (16 + 25), "mine")
    ]
