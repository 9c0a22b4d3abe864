"""Tests for column expressions, checked against plain Python equivalents."""

import math
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from flightlake.functions import dates, numbers, text
from flightlake.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from flightlake.sources.workspace import create_local_df

NUMERIC_STRINGS = [
    *("".join(chars) for n in range(5) for chars in product(" \t+-07.ed", repeat=n)),
    *("2147483647", "2147483648", "-2147483648", "-2147483649", "0" * 30 + "5"),
    *("NaN", "Infinity", "inf", "0x1p3", "1e999", "1,204", "٣", "5\n", " 5", "1_0"),
]


def evaluate(spark, column_fn, types: list[str], rows: list[tuple]) -> list:
    columns = [f"c{n}" for n in range(len(types))]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(columns, types, strict=True)
    )
    result_df = create_local_df(spark, rows, schema).select(
        column_fn(*map(F.col, columns))
    )
    return [value for (value,) in result_df.collect()]


def test_parse_int_accepts_only_32_bit_ascii_integers(spark):
    def parse_expected(value: str) -> int | None:
        is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", value)
        return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None

    parsed = evaluate(
        spark, numbers.parse_int, ["string"], [(t,) for t in NUMERIC_STRINGS]
    )
    assert parsed == list(map(parse_expected, NUMERIC_STRINGS))


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    def parse_expected(value: str) -> float | None:
        is_number = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *", value
        )
        return float(value) if is_number and math.isfinite(float(value)) else None

    parsed = evaluate(
        spark, numbers.parse_double, ["string"], [(t,) for t in NUMERIC_STRINGS]
    )
    assert parsed == list(map(parse_expected, NUMERIC_STRINGS))


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = list(product(range(-1500, 1500), [3, 8, 40, 200, 1000]))
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    assert evaluate(spark, numbers.rounded_ratio, ["long", "long"], pairs) == expected


def test_percent_is_null_for_zero_denominator_or_null_numerator(spark):
    rows = [(1, 0), (0, 0), (None, 1)]
    assert (
        evaluate(spark, numbers.rounded_percent, ["long", "long"], rows) == [None] * 3
    )


def test_floor_div_handles_negative_and_large_values(spark):
    values = [-61, -60, -1, 0, 59, 60, 2**62 + 1]
    actual = evaluate(
        spark, lambda col: numbers.floor_div(col, 60), ["long"], [(v,) for v in values]
    )
    assert actual == [value // 60 for value in values]


def test_invalid_dates_are_null(spark):
    cases = {
        (2016, 2, 29): date(2016, 2, 29),
        (9999, 12, 31): date(9999, 12, 31),
        (2015, 2, 29): None,
        (2015, 13, 1): None,
        (0, 1, 1): None,
        (10000, 1, 1): None,
        (2015, None, 1): None,
    }
    assert evaluate(spark, dates.calendar_date, ["int"] * 3, list(cases)) == list(
        cases.values()
    )


def test_clock_minutes_accepts_valid_times_from_0000_to_2400(spark):
    cases = {
        0: 0,
        5: 5,
        1359: 839,
        2400: 1440,
        2401: None,
        1260: None,
        -1: None,
        None: None,
    }
    actual = evaluate(spark, dates.clock_minutes, ["int"], [(hhmm,) for hhmm in cases])
    assert actual == list(cases.values())


def test_2400_rolls_over_to_next_day(spark):
    def to_timestamp(day, hhmm):
        return dates.epoch_minute_to_timestamp(dates.epoch_minute(day, hhmm))

    actual = evaluate(
        spark, to_timestamp, ["date", "int"], [(date(2015, 12, 31), 2400)]
    )
    assert actual == [datetime(2016, 1, 1)]


def test_weekday_name_accepts_only_1_to_7(spark):
    actual = evaluate(
        spark, dates.weekday_name, ["int"], [(1,), (7,), (0,), (8,), (-1,), (None,)]
    )
    assert actual == ["Monday", "Sunday", None, None, None, None]


def test_airport_code_requires_three_uppercase_ascii_letters(spark):
    cases = {
        "ABC": True,
        "abc": False,
        "ABC\n": False,
        "ÅBC": False,
        "10397": False,
        None: None,
    }
    actual = evaluate(
        spark, text.is_airport_code, ["string"], [(code,) for code in cases]
    )
    assert actual == list(cases.values())


def test_great_circle_distances(spark):
    quarter_circle = math.pi * EARTH_RADIUS_MILES / 2
    cases = {
        (5, 5, 5, 5): 0,
        (0, 0, 90, 0): quarter_circle,
        (0, -90, 0, 90): 2 * quarter_circle,
    }
    *actual, out_of_range = evaluate(
        spark, great_circle_miles, ["double"] * 4, [*cases, (91, 0, 0, 0)]
    )
    assert actual == pytest.approx(list(cases.values()))
    assert out_of_range is None
