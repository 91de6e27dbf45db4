import random
from datetime import UTC, date, datetime
from decimal import Decimal
from json import loads

import pytest
from pyspark.sql import functions as F

from haulwatt.functions import clock, geo, json
from tests.support import records


def evaluate(spark, *columns):
    return list(
        records(
            spark.range(1).select(*(c.alias(f"c{n}") for n, c in enumerate(columns)))
        )[0].values()
    )


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("keys", [(), ("id",), ("absent",)])
def test_parse_record_requires_exactly_one_json_object(spark, keys):
    # Synthetic malformed input: at each position, truncate, splice in a second record, or delete or insert a character.
    line = '{"id":"a","n":1.50,"alerts":[{"code":"x","level":null},"y"],"p":{"c":[1,{"z":true}]},"u":"å\\u00e4"}'
    rng = random.Random(1)
    positions = range(len(line) + 1)
    texts = [
        text
        for pos in positions
        for text in (line[:pos], line[:pos] + line, line[:pos] + line[pos + 1 :])
    ]
    texts += [
        line[:pos] + rng.choice("{}[],:\"x1 '\\") + line[pos:]
        for pos in positions
        for _ in range(8)
    ]
    texts += [
        "  ",
        "null",
        "[]",
        "[{}]",
        "5",
        '"x"',
        "{'a':1}",
        '{"a":NaN}',
        "{},{}",
        "{}]",
        "{}",
        " {} ",
    ]
    parsed = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", json.parse_record("text", keys).isNotNull().alias("is_record")
    )
    assert [
        row["text"]
        for row in records(parsed)
        if row["is_record"] != is_json_object(row["text"])
    ] == []


def test_json_keys_are_case_sensitive(spark):
    record = json.parse_record(
        F.lit('{"Wheel Speed":70.5,"Wheel speed":60,"batt.soc":9}')
    )
    actual = evaluate(
        spark,
        *(
            record[key]
            for key in ("Wheel Speed", "Wheel speed", "wheel speed", "batt.soc")
        ),
    )
    assert actual == ["70.5", "60", None, "9"]


@pytest.mark.parametrize(
    ("type_name", "cases"),
    [
        (
            "double",
            {
                "1.5": 1.5,
                " -2 ": -2.0,
                "1e3": 1000.0,
                "n/a": None,
                "NaN": None,
                "1d": None,
                "": None,
            },
        ),
        (
            "int",
            {
                "12": 12,
                "12.0": 12,
                "-7": -7,
                "12.5": None,
                "1e3x": None,
                "9999999999": None,
                "true": None,
            },
        ),
        ("decimal(10,4)", {"0.4636": Decimal("0.4636"), "free": None}),
        ("boolean", {"true": True, "false": False, "yes": None, "1": None}),
        (
            "date",
            {
                "2025-02-03": date(2025, 2, 3),
                "2025-02-30": None,
                "2025": None,
                "2025-02-03T00:00:00": None,
            },
        ),
        (
            "timestamp",
            {
                "2025-02-03T09:45:00Z": datetime(2025, 2, 3, 9, 45, tzinfo=UTC),
                "2025-02-03T09:45:00": datetime(2025, 2, 3, 9, 45, tzinfo=UTC),
                "2025-02-03T09:45Z": datetime(2025, 2, 3, 9, 45, tzinfo=UTC),
                "2025-02-03T10:45:00.5+01:00": datetime(
                    2025, 2, 3, 9, 45, 0, 500_000, tzinfo=UTC
                ),
                "2025-02-30T25:00:00Z": None,
                "2025-02-03": None,
                "now": None,
            },
        ),
    ],
)
def test_unparseable_values_become_null(spark, type_name, cases):
    assert evaluate(
        spark, *(json.try_parse_as(F.lit(text), type_name) for text in cases)
    ) == list(cases.values())


@pytest.mark.parametrize(
    "text", ["2025-02-03T23:59:59.25Z", "1969-12-31T23:00:01Z", "2025-09-28T03:00:00Z"]
)
def test_clock_functions_use_utc_regardless_of_session_timezone(spark, text):
    ts = datetime.fromisoformat(text)
    ts_col = F.lit(ts)
    actual = evaluate(
        spark,
        clock.format_iso_timestamp(ts_col),
        clock.utc_date(ts_col),
        clock.utc_hour(ts_col),
        clock.utc_midnight(clock.utc_date(ts_col)),
    )
    assert actual == [
        text,
        ts.date(),
        ts.hour,
        ts.replace(hour=0, minute=0, second=0, microsecond=0),
    ]


def test_great_circle_distances(spark):
    pairs = [(0, 0, 0, 1), (0, 179.5, 0, -179.5), (60, 15, 60, 15), (90, 0, -90, 0)]
    actual = evaluate(
        spark, *(geo.great_circle_km(*map(F.lit, pair)) for pair in pairs)
    )
    assert actual == pytest.approx([111.195, 111.195, 0, 20_015.087], abs=1e-3)
    assert evaluate(
        spark, geo.great_circle_km(F.lit(None), F.lit(0), F.lit(0), F.lit(0))
    ) == [None]
