"""Compute pooled skill scores and compare them with per-basin scores.

The forecast log is scanned once and reduced to sufficient statistics per model and basin. Any set
of basins can be scored from those statistics without rescanning the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, covar_pop, try_divide, when

from gaugecast.columns import MODEL, OBSERVED
from gaugecast.functions.numeric import squared
from gaugecast.functions.skill import population_std
from gaugecast.operators.ranking import exact_quantile
from gaugecast.operators.scoring import SERIES_KEY, finite_pairs, forecast_error
from gaugecast.sinks.scratch import materialize
from gaugecast.sources.catalog import AREA, SOIL, UNKNOWN, with_catchment

# Below this NSE (zero, with a rounding tolerance), a model is worse than predicting the basin mean.
FAILING_NSE_THRESHOLD = -1e-9

# Minimum drainage areas, in square miles, for medium and large catchments.
MEDIUM_AREA = 100
LARGE_AREA = 1000


def compute_basin_stats(pairs: DataFrame) -> DataFrame:
    """Compute the sufficient statistics for NSE per series: `pairs`, `squared_error`, and the
    observations' `mean`, `low`, `high` and `scatter` (sum of squared deviations from the mean).
    """
    return (
        finite_pairs(pairs)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("pairs"),
            F.sum(squared(forecast_error())).alias("squared_error"),
            avg(OBSERVED).alias("mean"),
            F.min(OBSERVED).alias("low"),
            F.max(OBSERVED).alias("high"),
            (squared(population_std(OBSERVED)) * count("*")).alias("scatter"),
        )
    )


def pooled_stats_aggregates() -> list[Column]:
    """Return aggregate expressions that merge per-basin statistics into pooled statistics."""
    pair_count, mean = col("pairs"), col("mean")
    pooled_mean = F.sum(pair_count * mean) / F.sum(pair_count)
    # Express sum(pair_count * (mean - pooled_mean)^2) with covariances. They are accumulated
    # around running means, which takes a single pass and avoids catastrophic cancellation.
    between_sum_of_squares = count("*") * (
        covar_pop(pair_count * mean, mean) - pooled_mean * covar_pop(pair_count, mean)
    )
    return [
        F.sum(pair_count).alias("pairs"),
        F.sum("squared_error").alias("squared_error"),
        pooled_mean.alias("mean"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        (F.sum("scatter") + between_sum_of_squares).alias("scatter"),
    ]


def explained_variance_ratio(residual_col: str = "squared_error") -> Column:
    """Return 1 - `residual_col` / `scatter` (NSE by default), or null for constant observations."""
    return when(col("high") > col("low"), 1 - try_divide(residual_col, "scatter"))


def compare_pooled_and_basin_nse(pairs: DataFrame) -> DataFrame:
    """Return each model's pooled NSE with summary statistics of its per-basin NSE.

    `between_basin_share` is the pooled NSE of a baseline that predicts each basin's mean.
    """
    basin_stats = materialize(
        compute_basin_stats(pairs).withColumn("nse", explained_variance_ratio())
    )
    model_stats = basin_stats.groupBy(MODEL).agg(
        *pooled_stats_aggregates(),
        F.sum("scatter").alias("scatter_within_basins"),
        count("nse").alias("scored_basins"),
        F.min("nse").alias("worst_nse"),
        F.max("nse").alias("best_nse"),
        _count_failing_basins(),
    )
    return _with_median_nse(model_stats, basin_stats, [MODEL]).select(
        MODEL,
        explained_variance_ratio().alias("pooled_nse"),
        "scored_basins",
        "median_nse",
        "worst_nse",
        "best_nse",
        "failing_basins",
        explained_variance_ratio("scatter_within_basins").alias("between_basin_share"),
    )


def score_by_catchment_type(pairs: DataFrame, catchments: DataFrame) -> DataFrame:
    """Return each model's median NSE and failing basin count by catchment size class and soil."""
    scores = compute_basin_stats(pairs).select(
        *SERIES_KEY, explained_variance_ratio().alias("nse")
    )
    area = col(AREA)
    size_class = (
        when(area.isNull(), UNKNOWN)
        .when(area < MEDIUM_AREA, "small")
        .when(area < LARGE_AREA, "medium")
        .otherwise("large")
    )
    enriched = with_catchment(scores.filter(col("nse").isNotNull()), catchments)
    basin_stats = materialize(
        enriched.select(MODEL, size_class.alias("size_class"), SOIL, "nse")
    )
    keys = [MODEL, "size_class", SOIL]
    group_stats = basin_stats.groupBy(*keys).agg(
        count("*").alias("basin_count"), _count_failing_basins()
    )
    return _with_median_nse(group_stats, basin_stats, keys).select(
        *keys, "basin_count", "median_nse", "failing_basins"
    )


def _count_failing_basins() -> Column:
    return count_if(col("nse") < FAILING_NSE_THRESHOLD).alias("failing_basins")


def _with_median_nse(
    group_stats: DataFrame, basin_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return group_stats.join(
        exact_quantile(basin_stats, "nse", 0.5, "median_nse", keys), list(keys), "left"
    )
