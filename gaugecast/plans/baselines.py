"""Baseline forecasts for benchmarking models, plus basin flow signatures and clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gaugecast.columns import BASIN, DAY_KEY, FLOW, PRED, TARGET
from gaugecast.functions.skill import SkillMetrics
from gaugecast.models.linear import score_linear_holdouts
from gaugecast.models.regimes import DEFAULT_CLUSTERS, cluster_basins
from gaugecast.operators.baselines import (
    DEFAULT_HORIZONS,
    climatology_forecast,
    persistence_forecast,
    score_persistence,
)
from gaugecast.operators.reports import build_holdout_report
from gaugecast.operators.signatures import compute_flow_signatures, with_runoff_ratio
from gaugecast.operators.splits import split_by_time
from gaugecast.plans import inputs
from gaugecast.scope import DEFAULT_TEST_FRACTION, STUDY_PERIOD, Period, Sites
from gaugecast.sources.tables import read_table


def persistence_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD,
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Score the persistence baseline (tomorrow's discharge equals today's) from the raw feeds."""
    rows = inputs.build_features_from_feeds(spark, data_dir, sites, period).select(
        *DAY_KEY, FLOW, TARGET
    )
    predictions = persistence_forecast(split_by_time(rows, test_fraction).test)
    return build_holdout_report(predictions, read_table(spark, data_dir, "basins"))


def climatology_baseline(
    spark: SparkSession, data_dir: str, *, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Score the seasonal-average forecast per basin, as a baseline for seasonal skill."""
    rows = inputs.build_features_from_panel(spark, data_dir).select(*DAY_KEY, TARGET)
    metrics = SkillMetrics(TARGET, PRED)
    counts = [metrics.n.alias("n"), count(PRED).alias("n_forecast")]
    predictions = climatology_forecast(split_by_time(rows, test_fraction))
    return predictions.groupBy(BASIN).agg(*counts, *metrics.named("nse", "rmse", "mae"))


def persistence_by_horizon(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Score the persistence baseline by basin and forecast horizon."""
    return score_persistence(inputs.panel(spark, data_dir), horizons)


def leave_one_basin_out_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-basin-out cross-validation with a linear rainfall-runoff model."""
    return score_linear_holdouts(inputs.build_features_from_panel(spark, data_dir))


def basin_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow signatures per basin to help identify arid, flashy and tidal rivers."""
    signatures = compute_flow_signatures(inputs.panel(spark, data_dir))
    return with_runoff_ratio(signatures, read_table(spark, data_dir, "catchments"))


def basin_regime_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """Cluster basins by flow magnitude and regime so that a model can be trained per cluster."""
    return cluster_basins(
        compute_flow_signatures(inputs.panel(spark, data_dir)), clusters
    )
