"""Jobs that build, profile and audit feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugecast.columns import DAY_KEY
from gaugecast.incremental.features import IncrementalFeatureTable
from gaugecast.operators import feature_audits
from gaugecast.operators.features import (
    IS_COMPLETE,
    NEXT_DAY_SPEC,
    WEEK_AHEAD_SPEC,
    FeatureSpec,
    build_feature_table,
    select_inference_rows,
    derive_latest_features,
    get_recent_history,
)
from gaugecast.operators.panel import build_panel
from gaugecast.operators.wetness import DEFAULT_DECAY, find_best_decays, with_wetness
from gaugecast.plans import inputs
from gaugecast.scope import DEFAULT_TEST_FRACTION, STUDY_PERIOD, Period, Sites
from gaugecast.session import cached
from gaugecast.sinks.outputs import Outputs
from gaugecast.sources.tables import read_table

LONG_MEMORY_DECAY = 0.99


def make_features(
    spark: SparkSession, data_dir: str, *, spec: FeatureSpec = NEXT_DAY_SPEC
) -> DataFrame:
    """Derive the lag, rolling, seasonal and wetness features and the target from the panel."""
    return build_feature_table(inputs.panel(spark, data_dir), spec)


def features_week_ahead(
    spark: SparkSession, data_dir: str, *, spec: FeatureSpec = WEEK_AHEAD_SPEC
) -> DataFrame:
    """Build the feature table for a forecast seven rows ahead, with fewer and longer lags."""
    return make_features(spark, data_dir, spec=spec)


def raw_to_features(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the model-ready feature table from the raw feeds in one run.

    Writes `features`, and its row, basin and feature counts as `feature_counts`.
    """
    outputs = Outputs(spark, output_dir)
    features = outputs.table(
        "features", inputs.build_features_from_feeds(spark, data_dir, sites, period)
    )
    outputs.json("feature_counts", feature_audits.table_counts(features))
    return features


def update_stored_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    spec: FeatureSpec = NEXT_DAY_SPEC,
) -> DataFrame:
    """Append features for the panel rows in `data_dir` to the feature table in `output_dir`.

    Returns the appended rows. Late-arriving rows, which predate their basin's latest processed
    date, are quarantined in `late_days` with a warning.
    """
    return IncrementalFeatureTable(spark, output_dir, spec).append(
        read_table(spark, data_dir, "basin_days")
    )


def latest_feature_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each basin's latest, unlabelled feature row for next-day inference.

    Writes `latest_features`, and `incomplete_basins` for latest rows with missing features.
    """
    with cached(
        derive_latest_features(get_recent_history(inputs.panel(spark, data_dir)))
    ) as latest:
        return Outputs(spark, output_dir).tables(
            latest_features=select_inference_rows(latest),
            incomplete_basins=latest.filter(~col(IS_COMPLETE)).select(*DAY_KEY),
        )["latest_features"]


def antecedent_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily antecedent precipitation index at the default and long-memory decays."""
    return (
        inputs.panel(spark, data_dir)
        .transform(with_wetness, DEFAULT_DECAY, "index_085")
        .transform(with_wetness, LONG_MEMORY_DECAY, "index_099")
        .select(*DAY_KEY, "index_085", "index_099")
    )


def calibrate_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decay that maximizes the wetness index's correlation with discharge per basin."""
    return find_best_decays(inputs.panel(spark, data_dir))


def lag_correlations(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = NEXT_DAY_SPEC.lags
) -> DataFrame:
    """Correlate discharge with lagged precipitation and discharge per basin, for lag selection."""
    return feature_audits.correlate_lags(inputs.panel(spark, data_dir), lags)


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, basins and features in the feature table."""
    return feature_audits.table_counts(
        inputs.build_features_from_panel(spark, data_dir)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features in order, with their range, spread and correlation with the target."""
    return feature_audits.profile_features(
        inputs.build_features_from_panel(spark, data_dir)
    )


def feature_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel rows dropped during feature engineering, by basin and reason."""
    return feature_audits.count_attrition(read_table(spark, data_dir, "basin_days"))


def features_across_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature rows whose lags or target silently span date gaps."""
    return feature_audits.find_rows_spanning_gaps(inputs.panel(spark, data_dir))


def interpolation_leak_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD,
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Count the train and test rows built from the raw feeds that depend on imputed values."""
    flagged_panel = build_panel(inputs.load_source_days(spark, data_dir, sites, period))
    return feature_audits.count_imputed_rows(flagged_panel, test_fraction)
