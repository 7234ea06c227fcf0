"""Pooled and grouped evaluation metrics for the logged forecasts."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.columns import BASIN, MODEL
from gaugecast.operators import bootstrap, comparisons, pooling, scoring
from gaugecast.plans import inputs
from gaugecast.sinks.outputs import Outputs
from gaugecast.sources.catalog import with_basin_names
from gaugecast.sources.tables import read_table


def score_forecasts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each model across all basins with NSE, KGE, RMSE, MAE and R squared.

    Writes `model_scores` as JSON.
    """
    scores = scoring.score(inputs.pairs(spark, data_dir), MODEL)
    return Outputs(spark, output_dir).json("model_scores", scores)


def scores_by_basin(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each model per basin, which is more representative of skill than a pooled score.

    Writes `basin_scores`, and `uncatalogued_basins` for basins missing from the catalog.
    """
    outputs = Outputs(spark, output_dir)
    basins = read_table(spark, data_dir, "basins")
    scores = scoring.score(inputs.pairs(spark, data_dir), MODEL, BASIN)
    basin_scores = outputs.table("basin_scores", with_basin_names(scores, basins))
    uncatalogued = (
        basin_scores.select(BASIN).distinct().join(basins, BASIN, "left_anti")
    )
    outputs.table("uncatalogued_basins", uncatalogued)
    return basin_scores


def kge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each basin's KGE into correlation, variability and bias for error analysis."""
    return scoring.decompose_kge(inputs.pairs(spark, data_dir))


def log_space_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecasts in log space to give low flows and floods comparable weight."""
    return scoring.score_in_log_space(inputs.pairs(spark, data_dir))


def scores_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model by year and season, with subtotals."""
    return scoring.score_by_period(inputs.pairs(spark, data_dir))


def scores_by_flow_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors by flow regime (low, middle and flood), defined per basin."""
    return scoring.score_by_flow_regime(inputs.pairs(spark, data_dir))


def rolling_skill(
    spark: SparkSession, data_dir: str, *, span_days: int = scoring.DEFAULT_SPAN_DAYS
) -> DataFrame:
    """Score each model per basin over a trailing window of `span_days` days."""
    return scoring.score_trailing_days(inputs.pairs(spark, data_dir), span_days)


def annual_peak_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's magnitude and timing errors for annual peak flows."""
    return scoring.compare_annual_peaks(inputs.pairs(spark, data_dir))


def flood_alert_scores(
    spark: SparkSession, data_dir: str, *, quantile: float = scoring.FLOOD_QUANTILE
) -> DataFrame:
    """Count each model's hits, misses and false alarms against each basin's flood threshold."""
    return scoring.score_flood_alerts(inputs.pairs(spark, data_dir), quantile)


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's observation, forecast and error percentiles in a single pass."""
    return scoring.estimate_quantiles(inputs.pairs(spark, data_dir))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise per basin, using only the dates that both models forecast."""
    return comparisons.compare_models_pairwise(inputs.pairs(spark, data_dir))


def skill_over_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model against the persistence baseline (last observed value) per basin."""
    return comparisons.score_against_persistence(inputs.pairs(spark, data_dir))


def pooled_vs_basin_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pooled and per-basin NSE, as large rivers can mask poorly performing basins."""
    return pooling.compare_pooled_and_basin_nse(inputs.pairs(spark, data_dir))


def skill_by_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model by catchment size and soil type."""
    catchments = read_table(spark, data_dir, "catchments")
    return pooling.score_by_catchment_type(inputs.pairs(spark, data_dir), catchments)


def bootstrap_skill_intervals(
    spark: SparkSession, data_dir: str, *, resamples: int = bootstrap.DEFAULT_RESAMPLES
) -> DataFrame:
    """Bootstrap a confidence interval for each model's pooled NSE by resampling basins."""
    return bootstrap.bootstrap_nse_intervals(inputs.pairs(spark, data_dir), resamples)
