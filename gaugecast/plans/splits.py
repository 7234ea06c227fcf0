"""Train/test splits of the input panel's feature rows, and comparisons between the sets."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gaugecast.columns import BASIN, DAY_KEY, FLOW, TARGET
from gaugecast.operators import feature_audits
from gaugecast.operators.scaling import (
    FLOW_MEAN,
    FLOW_STD,
    flow_statistics,
    standardize_flow,
)
from gaugecast.operators.splits import (
    DEFAULT_FOLDS,
    FOLD,
    SIDE,
    check_test_fraction,
    assign_folds,
    number_by_time,
    split_by_time,
    with_fold_sizes,
)
from gaugecast.plans import inputs
from gaugecast.scope import DEFAULT_TEST_FRACTION
from gaugecast.sinks.outputs import Outputs
from gaugecast.sinks.scratch import materialize, scratch_tables


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the feature rows of all basins chronologically, using the earliest for training.

    Writes `split` with all feature columns, partitioned by train/test side. Returns each row's
    position and side.
    """
    check_test_fraction(test_fraction)
    with scratch_tables(spark) as store:
        features = store(inputs.build_features_from_panel(spark, data_dir))
        numbered_split = number_by_time(features, test_fraction)
        split_df = replace(numbered_split, rows=features).with_side()
        Outputs(spark, output_dir).table("split", split_df, partition_by=[SIDE])
    return numbered_split.with_side()


def split_summary(
    spark: SparkSession, data_dir: str, *, test_percents: Sequence[int] = (10, 20, 30)
) -> DataFrame:
    """Compare train and test set sizes, date ranges and basins across test fractions."""
    return feature_audits.compare_splits(
        inputs.build_features_from_panel(spark, data_dir), test_percents
    )


def basin_holdout_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    fold_count: int | None = DEFAULT_FOLDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign whole basins to cross-validation folds, to evaluate a model on unseen basins.

    Writes `folds` (one row per basin) and `fold_rows` (every feature row with its fold). Each fold
    uses its own rows as the test set and all other rows as the training set.
    """
    features = inputs.build_features_from_panel(spark, data_dir)
    folds = materialize(assign_folds(features, fold_count))
    return Outputs(spark, output_dir).tables(
        folds=with_fold_sizes(folds),
        fold_rows=features.join(folds.select(BASIN, FOLD), BASIN),
    )["folds"]


def normalize_by_basin(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Standardize flow and target per basin, using statistics from the training rows only.

    Writes `flow_statistics`, which is used to convert later forecasts back to cfs.
    """
    flow_df = inputs.build_features_from_panel(spark, data_dir).select(
        *DAY_KEY, FLOW, TARGET
    )
    split = split_by_time(flow_df, test_fraction)
    statistics = Outputs(spark, output_dir).table(
        "flow_statistics", flow_statistics(split.train)
    )
    scaled_columns = [
        standardize_flow(FLOW).alias("flow_z"),
        standardize_flow(TARGET).alias("target_z"),
    ]
    joined_df = split.with_side().join(statistics, BASIN, "left")
    return joined_df.select(*DAY_KEY, SIDE, FLOW_MEAN, FLOW_STD, *scaled_columns)


def feature_drift(
    spark: SparkSession, data_dir: str, *, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Measure each feature's train-to-test drift and how often it is outside its training range."""
    split = split_by_time(
        inputs.build_features_from_panel(spark, data_dir), test_fraction
    )
    return feature_audits.measure_drift(split)
