"""Summary reports and chart data for the logged forecasts."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.columns import BASIN, DATE, MODEL, OBSERVED, SIMULATED
from gaugecast.operators import reports
from gaugecast.plans import inputs
from gaugecast.sinks.outputs import Outputs
from gaugecast.sources.catalog import with_basin_names
from gaugecast.sources.tables import read_table


def run_summary_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each model's date range and pooled and per-basin scores, and return a summary.

    Writes `run_summary` as JSON, then reads it back to compute the returned summary.
    """
    models, basins = (
        read_table(spark, data_dir, name) for name in ("forecast_models", "basins")
    )
    report = reports.build_model_report(inputs.pairs(spark, data_dir), models, basins)
    return reports.summarize_report(
        Outputs(spark, output_dir).json("run_summary", report)
    )


def best_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basin with the highest NSE for each model."""
    best = reports.select_best_basins(inputs.pairs(spark, data_dir))
    return with_basin_names(best, read_table(spark, data_dir, "basins"))


def best_basin_hydrograph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and forecast series of each model's best basin for plotting."""
    basins = read_table(spark, data_dir, "basins")
    return reports.build_hydrographs(inputs.pairs(spark, data_dir), basins).select(
        "pair_id",
        MODEL,
        BASIN,
        "name",
        "nse",
        "kge",
        "point_number",
        DATE,
        OBSERVED,
        SIMULATED,
    )


def scatter_axis_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's axis limit, the exact 99.5th percentile of its observed discharge."""
    return reports.compute_axis_limits(inputs.pairs(spark, data_dir))


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observed vs. forecast points, each with its model's axis limit."""
    points = reports.build_scatter_points(inputs.pairs(spark, data_dir))
    return points.select("pair_id", MODEL, OBSERVED, SIMULATED, "axis_limit")


def scatter_density(
    spark: SparkSession, data_dir: str, *, bins: int = reports.DEFAULT_BINS
) -> DataFrame:
    """Bin the scatter points into a 2D histogram that can be plotted at any data volume."""
    return reports.build_scatter_grid(inputs.pairs(spark, data_dir), bins)
