"""Build report and chart tables from logged forecasts or new predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    count,
    count_distinct,
    floor,
    greatest,
    grouping,
    least,
    lit,
    min_by,
    struct,
    when,
)

from gaugecast.columns import BASIN, DATE, MODEL, OBSERVED, PRED, SIMULATED, TARGET
from gaugecast.functions.dates import format_iso_date
from gaugecast.functions.numeric import finite_or_null, is_finite
from gaugecast.functions.skill import METRICS, SkillMetrics
from gaugecast.operators.joins import join_summaries
from gaugecast.operators.ranking import exact_quantile, with_row_number
from gaugecast.operators.scoring import ALL, finite_pairs, score
from gaugecast.sources.catalog import with_basin_names

SCOPE = "scope"
OVERALL = "overall"
PER_BASIN = "per_basin"

# Cap the scatter plot axes at this quantile of the observations so floods do not dominate the scale.
AXIS_QUANTILE = 0.995
DEFAULT_BINS = 50

# Prevents floating-point error from pushing a value on a bin edge into the bin below.
_EDGE_TOLERANCE = 1e-9


def to_forecast_pairs(predictions: DataFrame) -> DataFrame:
    """Rename the target and prediction columns to match the forecast log schema."""
    return predictions.withColumnsRenamed({TARGET: OBSERVED, PRED: SIMULATED})


def aggregate_by_scope(
    df: DataFrame, aggregates: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per basin and overall in one scan. Overall rows have the basin ID `all`."""
    is_overall = grouping(BASIN) == 1
    scope = when(is_overall, OVERALL).otherwise(PER_BASIN).alias(SCOPE)
    grouped = df.groupingSets([[*keys, BASIN], [*keys]], *keys, BASIN).agg(
        scope, *aggregates
    )
    key_cols = [*keys, SCOPE, BASIN]
    value_cols = [name for name in grouped.columns if name not in key_cols]
    return grouped.select(*key_cols, *value_cols).fillna(ALL, [BASIN])


def score_predictions(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and metrics of `pred` against the target, per basin and overall."""
    return aggregate_by_scope(
        predictions, SkillMetrics(TARGET, PRED).named("n", *METRICS), keys
    )


def add_basin_names(scoped_df: DataFrame, basins: DataFrame) -> DataFrame:
    """Add basin names to the output of `aggregate_by_scope`.

    Overall rows get a null name, even if a real basin has the ID `all`.
    """
    name = when(col(SCOPE) == PER_BASIN, col("name"))
    return with_basin_names(scoped_df, basins).withColumn("name", name)


def build_holdout_report(predictions: DataFrame, basins: DataFrame) -> DataFrame:
    """Return test scores with basin names, scoped as `overall_holdout` or `per_basin_holdout`."""
    scores = add_basin_names(score_predictions(predictions), basins)
    return scores.withColumn(SCOPE, concat(SCOPE, lit("_holdout")))


def build_model_report(
    pairs: DataFrame, models: DataFrame, basins: DataFrame
) -> DataFrame:
    """Build nested period and metrics records for each model, per basin and overall.

    Records are kept separate because one document per model would grow with the number of basins.
    """
    skill = SkillMetrics(OBSERVED, SIMULATED)
    period = struct(
        format_iso_date(F.min(DATE)).alias("start"),
        format_iso_date(F.max(DATE)).alias("end"),
    )
    metrics = struct(*skill.named(*METRICS))
    aggregates = [skill.n.alias("n"), period.alias("period"), metrics.alias("metrics")]
    return (
        add_basin_names(aggregate_by_scope(pairs, aggregates, [MODEL]), basins)
        .join(models.select(MODEL, "model_name"), MODEL, "left")
        .select(MODEL, SCOPE, BASIN, "model_name", "name", "n", "period", "metrics")
    )


def summarize_report(report: DataFrame) -> DataFrame:
    """Flatten the output of `build_model_report` to period bounds and NSE rounded for display."""
    summary_cols = {
        "period_start": col("period.start"),
        "period_end": col("period.end"),
        "nse_digest": bround("metrics.nse", 3),
    }
    return report.withColumns(summary_cols).drop("period", "metrics")


def select_best_basins(pairs: DataFrame, keys: Sequence[str] = (MODEL,)) -> DataFrame:
    """Return each group's highest-NSE basin with its NSE and KGE, breaking ties by lowest ID."""
    scores = score(pairs, *keys, BASIN).filter(col("nse").isNotNull())
    best_basin = min_by(struct(BASIN, "nse", "kge"), struct(-col("nse"), BASIN))
    best_per_group = scores.groupBy(*keys).agg(best_basin.alias("best"))
    return best_per_group.filter(col("best").isNotNull()).select(*keys, "best.*")


def build_hydrographs(
    pairs: DataFrame,
    basins: DataFrame,
    keys: Sequence[str] = (MODEL,),
    order_by: Sequence[str] = (DATE, "pair_id"),
) -> DataFrame:
    """Return all rows for each group's best basin, with its name, scores and `point_number`."""
    best_basins = with_basin_names(select_best_basins(pairs, keys), basins)
    points = join_summaries(pairs, best_basins, [*keys, BASIN]).withColumns(
        {name: finite_or_null(name) for name in (OBSERVED, SIMULATED)}
    )
    return with_row_number(points, order_by, "point_number", keys)


def compute_axis_limits(pairs: DataFrame, keys: Sequence[str] = (MODEL,)) -> DataFrame:
    """Compute each group's `axis_limit` as the exact `AXIS_QUANTILE` of its finite observations."""
    observations = pairs.filter(is_finite(OBSERVED))
    return exact_quantile(observations, OBSERVED, AXIS_QUANTILE, "axis_limit", keys)


def build_scatter_points(pairs: DataFrame, keys: Sequence[str] = (MODEL,)) -> DataFrame:
    """Return all finite pairs with their group's `axis_limit`, including pairs that exceed it."""
    limits = compute_axis_limits(pairs, keys)
    if not keys:
        return finite_pairs(pairs).withColumn(
            "axis_limit", lit(limits.first()[0]).cast("double")
        )
    return join_summaries(finite_pairs(pairs), limits, keys)


def build_scatter_grid(pairs: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Build a 2D histogram of pair and basin counts per model, for plotting at any data volume.

    Bin -1 holds negative values, and bin `bins` holds values at or above the axis limit.
    """

    def bin_index(value_col: str) -> Column:
        position = bins * col(value_col) / col("axis_limit") + _EDGE_TOLERANCE
        return floor(least(greatest(position, lit(-1)), lit(bins))).cast("int")

    bin_cols = [
        bin_index(OBSERVED).alias("observed_bin"),
        bin_index(SIMULATED).alias("simulated_bin"),
    ]
    return (
        build_scatter_points(pairs)
        .filter(col("axis_limit") > 0)
        .groupBy(MODEL, *bin_cols)
        .agg(count("*").alias("pair_count"), count_distinct(BASIN).alias("basin_count"))
    )
