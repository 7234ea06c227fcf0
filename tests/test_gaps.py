"""Tests for adding missing dates, interpolation and gap reporting."""

from itertools import product

import pandas as pd
import pytest

from gaugecast.operators.gaps import (
    interpolate,
    list_gaps,
    add_missing_dates,
    repair_discharge,
)
from tests.helpers import collect_column, day, collect_by_key, collect_tuples

DAYS_SCHEMA = "basin_id string, date date, streamflow_cfs double"
_ = None


def make_series(spark, values):
    rows = [
        ("01", day(n), v if v is None else float(v))
        for n, v in enumerate(values, start=1)
    ]
    return spark.createDataFrame(rows, DAYS_SCHEMA)


@pytest.mark.parametrize(
    ("values", "limit", "expected"),
    [
        ([0, *[_] * 6, 7], 3, [0, 1, 2, 3, 4, 5, 6, 7]),
        ([0, *[_] * 8, 9], 3, [0, 1, 2, 3, _, _, 6, 7, 8, 9]),
        ([_, _, _, _, 5, _], 3, [_, 5, 5, 5, 5, 5]),
        ([_, 2, _, _, 8, _], None, [2, 2, 4, 6, 8, 8]),
        ([_, _], None, [_, _]),
    ],
)
def test_interpolation(spark, values, limit, expected):
    filled_df = interpolate(
        make_series(spark, values), "streamflow_cfs", "filled", limit=limit
    )
    expected_flags = [
        before is None and after is not None for before, after in zip(values, expected)
    ]
    assert [row[2:] for row in collect_tuples(filled_df)] == list(
        zip(expected, expected_flags)
    )


def test_add_missing_dates_can_skip_middle_of_long_gaps(spark):
    daily_df = spark.createDataFrame(
        [("01", day(1), 1.0), ("01", day(9), 2.0)], DAYS_SCHEMA
    )
    assert collect_column(add_missing_dates(daily_df), "streamflow_cfs") == [
        1,
        *[_] * 7,
        2,
    ]
    assert collect_column(add_missing_dates(daily_df, reach=2), "date") == [
        day(n) for n in (1, 2, 3, 7, 8, 9)
    ]


@pytest.fixture(scope="module")
def every_pattern():
    """Generate every 11-day gap pattern. Missing days are null at even offsets and have no row at odd ones."""
    return [
        ("".join(pattern), day(n), float(n * n) if bit == "1" else None)
        for pattern in product("01", repeat=11)
        for n, bit in enumerate(pattern)
        if bit == "1" or n % 2 == 0
    ]


def test_repair_matches_pandas_for_all_gap_patterns(spark, every_pattern):
    expected = {}
    for basin, basin_pdf in pd.DataFrame(every_pattern).groupby(0):
        observed = basin_pdf.set_index(pd.to_datetime(basin_pdf[1]))[2].asfreq("D")
        filled = observed.interpolate(limit=3, limit_direction="both").dropna()
        expected.update(
            {(basin, timestamp.date()): flow for timestamp, flow in filled.items()}
        )
    repaired_df = repair_discharge(spark.createDataFrame(every_pattern, DAYS_SCHEMA))
    actual = {
        key: row.streamflow_cfs
        for key, row in collect_by_key(repaired_df, "basin_id", "date").items()
    }
    assert actual == pytest.approx(expected)


def test_reported_filled_days_match_repaired_row_counts(spark, every_pattern):
    daily_df = spark.createDataFrame(every_pattern, DAYS_SCHEMA)
    reported_df = (
        list_gaps(daily_df)
        .where("filled_days > 0")
        .groupBy("basin_id")
        .sum("filled_days")
    )
    actual_df = repair_discharge(daily_df).where("filled").groupBy("basin_id").count()
    assert collect_tuples(reported_df) == collect_tuples(actual_df)


def test_classifies_gaps_by_position(spark):
    assert collect_tuples(
        list_gaps(make_series(spark, [_, 1, *[_] * 7, 2, *[_] * 4]))
    ) == [
        ("01", day(1), day(1), 1, "leading", 1),
        ("01", day(3), day(9), 7, "inner", 6),
        ("01", day(11), day(14), 4, "trailing", 3),
    ]
    assert collect_tuples(list_gaps(make_series(spark, [_, _]))) == [
        ("01", day(1), day(2), 2, "whole", 0)
    ]
