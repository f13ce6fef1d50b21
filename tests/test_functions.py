"""Tests for the column functions. All malformed JSON strings are synthetic."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import col, struct

from funnelmill.functions.json_text import (
    is_json,
    parse_amount,
    parse_digits,
    parse_midnight,
    parse_utc_time,
    with_json_fields,
)
from funnelmill.functions.numbers import exact_ratio
from funnelmill.functions.sales import is_lost, is_won
from funnelmill.functions.times import (
    MICROS_PER_DAY,
    from_instant,
    micros_between,
    time_bucket,
    to_instant,
)
from tests.tables import make_df


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_exact_ratio_rounds_once_and_half_away_from_zero(spark):
    rng = Random(3)
    pairs = [
        (153_489_862_000_000, 217 * MICROS_PER_DAY),
        (1, 20_000),
        (-1, 20_000),
        (1, 20_001),
        (0, 5),
    ]
    pairs += [
        (rng.randint(-(10**18), 10**18), rng.randint(10**6, 10**18)) for _ in range(200)
    ]
    df = make_df(spark, {"top": "bigint", "bottom": "bigint"}, [*pairs, (1, 0)])
    with localcontext(prec=60):
        expected = [
            (Decimal(num) / denom).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for num, denom in pairs
        ]
    assert [
        ratio for (ratio,) in df.select(exact_ratio("top", "bottom")).collect()
    ] == [*expected, None]


def test_stage_name_can_match_both_won_and_lost(spark):
    expected = {
        "Closed WON": (True, False),
        "Won / Lost": (True, True),
        "Open": (False, False),
        None: (False, False),
    }
    df = make_df(spark, {"stage_name": "string"}, [(name,) for name in expected])
    assert (
        dict(df.select("stage_name", struct(is_won(), is_lost())).collect()) == expected
    )


@pytest.mark.parametrize(
    "start", ["2025-03-09 02:30", "2025-11-02 01:30", "1969-12-31 23:59:59.999999"]
)
def test_time_arithmetic_ignores_daylight_saving(spark, start):
    start = datetime.fromisoformat(start)
    df = make_df(
        spark,
        {"start": "timestamp_ntz", "end": "timestamp_ntz"},
        [(start, start + timedelta(days=1))],
    )
    hour = timedelta(hours=1)
    result_df = df.select(
        micros_between("start", "end"),
        from_instant(to_instant("start")),
        time_bucket("start", hour),
    )
    assert tuple(result_df.first()) == (
        MICROS_PER_DAY,
        start,
        (start - datetime(1970, 1, 1)) // hour,
    )


def test_with_json_fields_parses_only_single_complete_objects(spark):
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"seal":0}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += [
        '{"a":01}',
        '{"a":1.}',
        '{"a":1,}',
        '[{"a":1}]',
        "null",
        "7",
        '"text"',
        "",
        " ",
        None,
    ]
    valid = {
        " {}\n": {},
        '{"a":null,"A":"null"}': {"a": None, "A": "null"},
        '{"a": 12345678.90, "b":1e2, "c":-0, "d":17}': {
            "a": "12345678.90",
            "b": "1e2",
            "c": "-0",
            "d": "17",
        },
        r'{"a":":1.50,","b":"é\"\\","c":true}': {
            "a": ":1.50,",
            "b": 'é"\\',
            "c": "true",
        },
        '{"a":"'
        + "long " * 50_000
        + '","b":0.10}': {"a": "long " * 50_000, "b": "0.10"},
    }
    df = make_df(spark, {"text": "string"}, [(text,) for text in (*invalid, *valid)])
    assert (
        dict(with_json_fields(df, "text").collect()) == dict.fromkeys(invalid) | valid
    )


def test_is_json_accepts_any_single_json_value(spark):
    expected = {
        "{}": True,
        "[1, 2]": True,
        "null": True,
        "7": True,
        "1, 2": False,
        "{": False,
        "": False,
        None: None,
    }
    assert apply_to_texts(spark, is_json, expected) == expected


@pytest.mark.parametrize(
    "parse, sound, malformed",
    [
        (
            parse_digits,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "-1", "+1", " 1", "1\n", "1.0", "١", ""],
        ),
        (
            parse_amount,
            {"-0.5": Decimal("-0.5"), "9" * 12: 10**12 - 1},
            ["9" * 13, "1.234", "1.", ".5", "1e2", "1,0"],
        ),
        (
            parse_midnight,
            {"2024-02-29": datetime(2024, 2, 29)},
            ["2025-02-29", "2025-1-01", "2025-01-01T00:00:00Z"],
        ),
        (
            parse_utc_time,
            {
                "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
                "2026-01-01T00:15:00+05:45": datetime(2025, 12, 31, 18, 30),
                "2026-01-01T23:45:00-00:30": datetime(2026, 1, 2, 0, 15),
            },
            [
                "2026-01-01T24:00:00Z",
                "2026-01-01T10:00:60Z",
                "2026-01-01T10:00:00",
                "2026-01-01T10:00:00.5Z",
            ],
        ),
    ],
)
def test_malformed_values_become_null(spark, parse, sound, malformed):
    assert apply_to_texts(spark, parse, [*sound, *malformed]) == sound | dict.fromkeys(
        malformed
    )
