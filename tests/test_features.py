"""Tests for the feature table and the wetness (antecedent precipitation) index."""

import random
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, dayofyear, lit, when

from gaugecast.operators.features import (
    IS_COMPLETE,
    FeatureSpec,
    extend_history,
    feature_names,
    build_feature_table,
    featurize,
    get_recent_history,
)
from gaugecast.operators.wetness import find_best_decays, with_wetness
from gaugecast.plans.features import latest_feature_rows, raw_to_features
from tests.helpers import (
    NAN,
    assert_same_rows,
    collect_column,
    day,
    collect_by_key,
    collect_tuples,
)
from tests.synthetic import to_raw_feeds, append_tables, make_dataframe, make_basin_rows


def make_panel(spark, rows):
    return make_dataframe(spark, "basin_days", rows)


def reference_wetness_index(precip, decay):
    """Sum the precipitation before each row, weighted 1, decay, decay^2, ... from newest to oldest."""
    weights = np.r_[0, decay ** np.arange(len(precip))]
    return np.convolve([amount or 0.0 for amount in precip], weights)[: len(precip)]


def test_complete_series_drops_31_rows_and_has_30_features(spark):
    rows = (
        make_basin_rows("31", 31)
        + make_basin_rows("32", 32)
        + make_basin_rows("90", 90)
    )
    features_df = build_feature_table(make_panel(spark, rows))
    assert collect_tuples(features_df.groupBy("basin_id").count()) == [
        ("32", 1),
        ("90", 59),
    ]
    assert feature_names(features_df) == features_df.columns[2:-1]
    assert len(feature_names(features_df)) == 30


def test_lags_and_target_use_row_offsets_across_date_gaps(spark):
    rows = [
        ("01", day(n), flow, 0.0, 0.0) for n, flow in [(20, 3.0), (1, 1.0), (2, 2.0)]
    ]
    features_df = featurize(make_panel(spark, rows))
    assert collect_column(features_df, "streamflow_cfs_lag_1d") == [None, 1, 2]
    assert collect_column(features_df, "target_streamflow_cfs") == [2, 3, None]


def test_rolling_features_exclude_current_row_and_require_full_window(spark):
    features_df = featurize(
        make_panel(spark, [("01", day(n), n, n, n) for n in range(1, 10)])
    )
    assert collect_column(features_df, "streamflow_rolling_mean_7d") == [None] * 7 + [
        4,
        5,
    ]
    assert collect_column(features_df, "precip_rolling_sum_7d") == [None] * 7 + [28, 35]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(lags=st.sets(st.integers(1, 45), max_size=3), seed=st.integers(0, 1000))
def test_row_is_complete_iff_no_feature_is_null(spark, lags, seed):
    rng = random.Random(seed)
    rows = [
        (*row[:2], *(None if rng.random() < 0.01 else value for value in row[2:]))
        for row in make_basin_rows("01", 900)
    ]
    features_df = featurize(make_panel(spark, rows), FeatureSpec(lags=tuple(lags)))
    feature_rows = features_df.drop("target_streamflow_cfs").collect()
    outcomes = {(row[IS_COMPLETE], None in tuple(row)) for row in feature_rows}
    assert outcomes == {(True, False), (False, True)}


def test_features_do_not_leak_from_future_dates_or_other_basins(spark):
    rows = make_basin_rows("01", 80)
    modified_rows = (
        rows[:50]
        + [(*row[:2], 1e6, 9.0, 99.0) for row in rows[50:]]
        + make_basin_rows("02", 80)
    )
    random.Random(0).shuffle(modified_rows)
    is_unmodified = (col("basin_id") == "01") & (col("date") <= rows[49][1])
    before_df, after_df = (
        featurize(make_panel(spark, r)).filter(is_unmodified)
        for r in (rows, modified_rows)
    )
    assert_same_rows(
        before_df.drop("target_streamflow_cfs"),
        after_df.drop("target_streamflow_cfs"),
        0,
    )


def test_preserves_extra_columns_and_drops_rows_with_missing_values(spark):
    day_of_year = dayofyear("date")
    extra_columns = {
        "snow.depth": when(day_of_year == 32, NAN).otherwise(1.0),
        "remark": when(day_of_year != 33, "fine"),
        "regulated": lit(True),
    }
    features_df = build_feature_table(
        make_panel(spark, make_basin_rows("01", 35)).withColumns(extra_columns)
    )
    assert collect_column(features_df, "day_of_year") == [31, 34]
    assert feature_names(features_df)[3:5] == ["snow.depth", "regulated"]


def test_error_lists_missing_panel_columns_in_sorted_order(spark):
    partial_df = make_panel(spark, make_basin_rows("01", 1)).drop(
        "streamflow_cfs", "air_temp_c"
    )
    with pytest.raises(ValueError, match=r"\['air_temp_c', 'streamflow_cfs'\]"):
        build_feature_table(partial_df)


def test_rejects_table_without_numeric_features(spark):
    no_features_df = spark.createDataFrame(
        [], "basin_id int, date date, target_streamflow_cfs double"
    )
    with pytest.raises(ValueError, match="no numeric feature"):
        feature_names(no_features_df)


@pytest.mark.parametrize("options", [{"lags": (1, 0)}, {"lags": (-1,)}, {"horizon": 0}])
def test_rejects_offsets_that_cause_target_leakage(options):
    with pytest.raises(ValueError, match="at least 1"):
        FeatureSpec(**options)


def test_wetness_matches_hand_computed_values(spark):
    rows = [
        ("01", day(n * n), 0.0, precip, 0.0)
        for n, precip in enumerate([1, None, 2, 0, 0])
    ]
    index = collect_column(
        with_wetness(make_panel(spark, rows)), "antecedent_precip_index"
    )
    assert index == pytest.approx([0, 1, 0.85, 2.7225, 2.314125])


@pytest.mark.parametrize("decay", [1e-120, 0.01, 0.5, 0.85, 0.99, 0.999999])
def test_wetness_is_numerically_stable_over_long_series(spark, decay):
    rows = make_basin_rows("01", 24_000, date(1950, 1, 1))
    index = collect_column(
        with_wetness(make_panel(spark, rows), decay, "index"), "index"
    )
    expected = reference_wetness_index([row[3] for row in rows], decay)
    np.testing.assert_allclose(index, expected, rtol=1e-12, atol=1e-90)


@pytest.mark.parametrize("decay", [0, 1, NAN])
def test_rejects_invalid_decay(spark, decay):
    with pytest.raises(ValueError, match="decay"):
        with_wetness(make_panel(spark, []), decay)


def test_incremental_wetness_matches_full_recompute(spark):
    old_rows = make_basin_rows("old", 200)
    new_rows = make_basin_rows("new", 20)
    recent_df = get_recent_history(make_panel(spark, old_rows[:150]))
    extended_df = extend_history(
        recent_df, make_panel(spark, old_rows[100:] + new_rows)
    )
    full_df = with_wetness(make_panel(spark, old_rows + new_rows))
    is_retained = (col("basin_id") == "new") | (col("date") >= old_rows[150 - 31][1])
    assert_same_rows(extended_df, full_df.filter(is_retained), 1e-12)


def test_calibration_recovers_true_decay(spark):
    rows = []
    for basin, decay in {"quick": 0.6, "slow": 0.97}.items():
        basin_rows = make_basin_rows(basin, 300)
        flows = 5 + 3 * reference_wetness_index([row[3] for row in basin_rows], decay)
        for n, (row, flow) in enumerate(zip(basin_rows, flows)):
            rows.append(
                (basin, row[1], None if n % 10 == 3 else flow, row[3] or None, None)
            )
    rows += [(*row[:2], 0.1, *row[3:]) for row in make_basin_rows("constant", 50)]
    rows += [
        (*row[:3], None, row[4]) for row in make_basin_rows("rainless", 50)
    ] + make_basin_rows("single", 1)

    best_decays = collect_by_key(
        find_best_decays(make_panel(spark, rows[::-1])), "basin_id"
    )
    assert {basin: row.decay for basin, row in best_decays.items()} == {
        "quick": 0.6,
        "slow": 0.97,
    }
    assert best_decays["slow"].correlation == pytest.approx(1)
    flow = np.array([row[2] for row in rows[:300]], dtype=float)
    index = reference_wetness_index([row[3] for row in rows[:300]], 0.85)
    expected = np.corrcoef(flow[~np.isnan(flow)], index[~np.isnan(flow)])[0, 1]
    assert (
        best_decays["quick"].n,
        best_decays["quick"].default_correlation,
    ) == pytest.approx((270, expected))


def test_incomplete_latest_row_does_not_fall_back_to_earlier_date(spark, tmp_path):
    incomplete_series = [
        *make_basin_rows("broken", 50),
        ("broken", date(2023, 1, 1), 5.0, None, 1.0),
    ]
    append_tables(tmp_path, basin_days=make_basin_rows("whole", 31) + incomplete_series)
    latest_df = latest_feature_rows(spark, tmp_path, output_dir=tmp_path)
    assert collect_tuples(latest_df.select("basin_id", "date")) == [
        ("whole", date(2022, 1, 31))
    ]
    incomplete_df = spark.read.parquet(str(tmp_path / "incomplete_basins"))
    assert collect_tuples(incomplete_df) == [("broken", date(2023, 1, 1))]


def test_features_from_raw_feeds_match_features_from_panel(spark, tmp_path):
    rows = make_basin_rows("01", 40) + make_basin_rows("02", 50)
    features_df = raw_to_features(
        spark, append_tables(tmp_path, **to_raw_feeds(rows)), output_dir=tmp_path
    )
    assert_same_rows(features_df, build_feature_table(make_panel(spark, rows)))
    counts = spark.read.json(str(tmp_path / "feature_counts")).first().asDict()
    assert counts == {"row_count": 28, "basin_count": 2, "feature_count": 30}
