"""Audit the feature table and its train/test splits for row attrition, leakage and drift."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from gaugecast.columns import BASIN, DATE, DAY_KEY, FLOW, PRECIP, TARGET, as_column
from gaugecast.functions.series import date_ordered_window
from gaugecast.functions.skill import SkillMetrics, population_std
from gaugecast.operators.features import (
    IS_COMPLETE,
    NEXT_DAY_SPEC,
    FeatureSpec,
    feature_names,
    build_feature_table,
    featurize,
)
from gaugecast.operators.panel import conform_panel
from gaugecast.operators.splits import SIDE, DateIndex, TimeSplit, split_by_time
from gaugecast.scope import DEFAULT_TEST_FRACTION
from gaugecast.session import run_concurrently
from gaugecast.sinks.scratch import materialize

# A test value must be more than this far outside the training range to count as out of range.
RANGE_TOLERANCE = 1e-6


def table_counts(features: DataFrame) -> DataFrame:
    """Return a single row with the row, basin and feature counts."""
    return features.agg(
        count("*").alias("row_count"),
        count_distinct(BASIN).alias("basin_count"),
        lit(len(feature_names(features))).cast("long").alias("feature_count"),
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Return each feature's position, summary statistics and correlation with the target."""
    feature_cols = feature_names(features)
    # Flag one row per basin to count basins in the same pass, without a distinct aggregate.
    flagged = features.withColumn(
        "_opens_basin", row_number().over(date_ordered_window()) == 1
    )
    feature_stats = (
        _unpivot_features(flagged, feature_cols, TARGET, "_opens_basin")
        .groupBy("at")
        .agg(
            count("*").alias("row_count"),
            count_if("_opens_basin").alias("basin_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            population_std("value").alias("std_value"),
            SkillMetrics(TARGET, "value").correlation.alias("target_correlation"),
        )
    )
    position = (col("at") + 1).alias("feature_position")
    return feature_stats.select(_feature_name(feature_cols), position, "*").drop("at")


def measure_drift(split: TimeSplit) -> DataFrame:
    """Return each feature's train-to-test mean shift and counts of out-of-range test values."""
    feature_cols = feature_names(split.rows)
    value = col("value")
    train_stats = (
        _unpivot_features(split.train, feature_cols)
        .groupBy("at")
        .agg(
            avg(value).alias("mean"),
            population_std(value).alias("std"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    train_mean = first("mean")
    train_std = first("std")
    test_mean = avg(value)
    # The training statistics have one row per feature, so they are small enough to broadcast.
    joined = _unpivot_features(split.test, feature_cols).join(
        broadcast(train_stats), "at"
    )
    drift = joined.groupBy("at").agg(
        train_mean.alias("train_mean"),
        test_mean.alias("test_mean"),
        train_std.alias("train_std"),
        try_divide(test_mean - train_mean, train_std).alias("mean_shift"),
        count_if(value < col("low") - RANGE_TOLERANCE).alias("below_range"),
        count_if(value > col("high") + RANGE_TOLERANCE).alias("above_range"),
    )
    return drift.select(_feature_name(feature_cols), "*").drop("at")


def count_attrition(
    raw_panel: DataFrame, spec: FeatureSpec = NEXT_DAY_SPEC
) -> DataFrame:
    """Count the input panel rows dropped during feature engineering, by basin and reason."""
    window = date_ordered_window()
    value_cols = [name for name in raw_panel.columns if name not in DAY_KEY]
    panel = (
        conform_panel(raw_panel)
        .groupBy(*DAY_KEY)
        .agg(
            *(first(as_column(n)).alias(n) for n in value_cols),
            count("*").alias("_copies"),
        )
    )
    row_status = (
        when(row_number().over(window) <= spec.lookback, "warm_up_rows")
        .when(lead(DATE, spec.horizon).over(window).isNull(), "unlabelled_rows")
        .when(col(IS_COMPLETE) & col(TARGET).isNotNull(), "feature_rows")
        .otherwise("incomplete_rows")
    )
    statuses = ("warm_up_rows", "unlabelled_rows", "feature_rows", "incomplete_rows")
    return (
        featurize(panel, spec)
        .withColumn("_fate", row_status)
        .groupBy(BASIN)
        .agg(
            F.sum("_copies").alias("stored_rows"),
            count("*").alias("panel_rows"),
            *(count_if(col("_fate") == status).alias(status) for status in statuses),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            (datediff(F.max(DATE), F.min(DATE)) + 1 - count("*")).alias("absent_days"),
        )
    )


def find_rows_spanning_gaps(
    panel: DataFrame, spec: FeatureSpec = NEXT_DAY_SPEC
) -> DataFrame:
    """Return the feature rows whose forecast horizon or lookback window spans missing dates."""
    boundary_dates = {
        "target_date": lead(DATE, spec.horizon).over(date_ordered_window()),
        "lookback_date": F.lag(DATE, spec.lookback).over(date_ordered_window()),
    }
    spans = build_feature_table(panel.withColumns(boundary_dates), spec).select(
        *DAY_KEY,
        *boundary_dates,
        datediff("target_date", DATE).alias("target_days"),
        datediff(DATE, "lookback_date").alias("lookback_days"),
    )
    return spans.filter(
        (col("target_days") > spec.horizon) | (col("lookback_days") > spec.lookback)
    )


def count_imputed_rows(
    flagged_panel: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Count feature rows with imputed values in a `build_panel` result, per basin and split side.

    Interpolation uses a later measurement, so these rows leak future data and inflate the scores.
    """
    flags = {
        "filled_flow": col("flow_filled"),
        "filled_target": lead("flow_filled").over(date_ordered_window()),
        "filled_temp": col("temp_filled"),
    }
    flagged_rows = build_feature_table(flagged_panel.withColumns(flags)).select(
        *DAY_KEY, *flags
    )
    return (
        split_by_time(flagged_rows, test_fraction)
        .with_side()
        .groupBy(BASIN, SIDE)
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in flags),
            count_if(greatest(*flags)).alias("any_filled"),
        )
    )


def correlate_lags(
    panel: DataFrame, lags: Sequence[int] = NEXT_DAY_SPEC.lags
) -> DataFrame:
    """Correlate discharge with lagged precipitation and lagged discharge, per basin and lag."""
    window = date_ordered_window()
    measures = {"precip": PRECIP, "flow": FLOW}
    lagged = [
        struct(
            lit(lag).alias("lag_rows"),
            *(
                F.lag(measure, lag).over(window).alias(name)
                for name, measure in measures.items()
            ),
        )
        for lag in sorted(set(lags))
    ]
    aggs = []
    for name in measures:
        skill = SkillMetrics(FLOW, name)
        aggs.append(skill.n_finite.alias(f"{name}_pairs"))
        aggs.append(skill.correlation.alias(f"{name}_correlation"))
    return (
        panel.select(BASIN, FLOW, array(*lagged).alias("lagged"))
        .select(BASIN, FLOW, inline("lagged"))
        .groupBy(BASIN, "lag_rows")
        .agg(*aggs)
    )


def compare_splits(features: DataFrame, test_percents: Sequence[int]) -> DataFrame:
    """Summarize train and test row counts, date bounds and basin counts per test percentage."""
    date_index = DateIndex(materialize(features.select(*DAY_KEY)))
    percents = sorted(set(test_percents))
    splits = run_concurrently(
        features.sparkSession,
        [partial(date_index.split, percent / 100) for percent in percents],
    )
    split_assignments = [
        struct(
            lit(percent).alias("test_percent"), split.cut.includes_row().alias("trains")
        )
        for percent, split in zip(percents, splits, strict=True)
    ]
    is_train, date = col("trains"), col(DATE)
    in_train = col("train_rows") > 0
    in_test = col("test_rows") > 0
    return (
        date_index.rows.select(*DAY_KEY, inline(array(*split_assignments)))
        .groupBy("test_percent", BASIN)
        .agg(
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
            F.max(when(is_train, date)).alias("train_end"),
            F.min(when(~is_train, date)).alias("test_start"),
            F.max(when(~is_train, date)).alias("test_end"),
        )
        .groupBy("test_percent")
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("test_rows").alias("test_rows"),
            F.max("train_end").alias("train_end"),
            F.min("test_start").alias("test_start"),
            F.max("test_end").alias("test_end"),
            count_if(in_train).alias("train_basins"),
            count_if(in_test).alias("test_basins"),
            count_if(~in_train).alias("unseen_basins"),
        )
    )


def _unpivot_features(
    df: DataFrame, feature_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the feature columns into rows of feature index (`at`) and `value`."""
    values = array(*(as_column(name).cast("double") for name in feature_cols))
    return df.select(*id_cols, posexplode(values).alias("at", "value"))


def _feature_name(feature_cols: Sequence[str]) -> Column:
    return lit(list(feature_cols))[col("at")].alias("feature")
