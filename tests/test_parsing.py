"""Tests for parsing and formatting numbers and dates. The malformed inputs are synthetic."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gaugecast.functions import dates, numeric
from tests.helpers import INF, NAN, collect_column


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"at int, value {data_type}")
    return collect_column(
        df.withColumn("result", column_fn(col("value"))), "result", ["at"]
    )


def test_parse_decimal_accepts_valid_numbers(spark):
    cases = {
        "12": 12,
        " 64 ": 64,
        "+7.0": 7,
        "-999": -999,
        "1.5E2": 150,
        ".5": 0.5,
        "5.": 5,
    }
    assert apply(spark, numeric.parse_decimal, cases) == list(cases.values())


def test_parse_decimal_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "Ice",
        "NaN",
        "Infinity",
        "1e999",
        "1,230",
        "<0.01",
        "48 cfs",
    ]
    invalid += ["1d", "2f", "0x1p3", "1e", "1_000", "\t5", "5\n", "١٢"]
    assert apply(spark, numeric.parse_decimal, invalid) == [None] * len(invalid)


def test_parse_measured_day_ignores_time_and_timezone(spark):
    inputs = [
        "2020-01-01",
        " 2020-01-01 ",
        "2020-01-01T23:00:00-05:00",
        "2020-01-01 00:30+09:00",
    ]
    assert apply(spark, dates.parse_measured_day, inputs) == [date(2020, 1, 1)] * len(
        inputs
    )


def test_parse_measured_day_returns_null_for_invalid_or_malformed_dates(spark):
    invalid = [
        None,
        "",
        "junk",
        "2021-02-29",
        "2020-13-01",
        "0000-01-01",
        "2020-1-5",
        "2020",
    ]
    invalid += [
        "20200101",
        "2020-01-011",
        "2020-01-01Z",
        "2020-01-01\n",
        "\t2020-01-01",
    ]
    assert apply(spark, dates.parse_measured_day, invalid) == [None] * len(invalid)


def test_strict_date_parsers_require_exact_format(spark):
    iso = ["2020-02-29", " 2020-02-29", "2020-02-29T00:00", "2020-02-30"]
    compact = ["20200229", "20210229", "202002290", "2020229"]
    expected = [date(2020, 2, 29), None, None, None]
    assert apply(spark, dates.parse_iso_date, iso) == expected
    assert apply(spark, dates.parse_compact_date, compact) == expected


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        40.0,
        -77.1276,
        1e-5,
        -2.5e-7,
        1e7,
        2e23,
        0.1 + 0.2,
        123456789.125,
    ]
    values += [round(rng.uniform(-180, 180), rng.randint(0, 16)) for _ in range(300)]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply(spark, numeric.plain_decimal, values, "double") == expected
    assert apply(spark, numeric.plain_decimal, [None, NAN, INF], "double") == [None] * 3


def test_log_flow_clamps_negative_flow_and_preserves_null(spark):
    log_flows = apply(spark, numeric.log_flow, [-5.0, 0.0, math.e - 1, None], "double")
    assert log_flows == pytest.approx([0, 0, 1, None])


def test_maps_months_to_seasons(spark):
    months = [date(2020, month, 15) for month in range(1, 13)]
    expected = ["DJF"] * 2 + ["MAM"] * 3 + ["JJA"] * 3 + ["SON"] * 3 + ["DJF"]
    assert apply(spark, dates.season, months, "date") == expected


def test_seasonal_encoding_completes_cycle_on_day_366(spark):
    encoding = dates.seasonal_encoding(lit(date(2020, 12, 31)))
    assert tuple(spark.range(1).select(*encoding.values()).first()) == pytest.approx(
        (366, 0, 1)
    )
