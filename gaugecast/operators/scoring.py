"""Score tables of logged forecasts: `observed_cfs` beside `simulated_cfs`, per model and basin.

A model or a basin may hold most of the rows, and any day may be logged any number of times. So
rows are always aggregated before anything is ordered within a series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    datediff,
    floor,
    get,
    lag,
    last,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from gaugecast.columns import BASIN, DATE, MODEL, OBSERVED, SIMULATED
from gaugecast.functions.dates import season, format_year
from gaugecast.functions.numeric import is_finite, log_flow, squared
from gaugecast.functions.series import next_non_null, cumulative_frame
from gaugecast.functions.skill import (
    METRICS,
    SkillMetrics,
    population_std,
    has_multiple_values,
)
from gaugecast.operators.joins import join_summaries
from gaugecast.operators.ranking import exact_quantile, with_cumulative_weight

SERIES_KEY = (MODEL, BASIN)
ALL = "all"

# Flows below the first of these tenths of a basin's record are low, and from the second on high.
LOW_FLOW_TENTHS = 3
HIGH_FLOW_TENTHS = 9

FLOOD_QUANTILE = 0.95
DEFAULT_SPAN_DAYS = 30
DEFAULT_PERMILLES = (50, 250, 500, 750, 950, 995)

# The sketch misplaces a quantile by about one part in this many of the rows.
_SKETCH_ACCURACY = 10_000


def finite_pairs(pairs: DataFrame) -> DataFrame:
    """The rows whose observation and forecast are both finite."""
    return pairs.filter(is_finite(OBSERVED) & is_finite(SIMULATED))


def forecast_error() -> Column:
    """Forecast minus observation."""
    return col(SIMULATED) - col(OBSERVED)


def score(pairs: DataFrame, *keys: Column | str) -> DataFrame:
    """The row counts and the five metrics of each group."""
    return pairs.groupBy(*keys).agg(
        *SkillMetrics(OBSERVED, SIMULATED).named("n", "n_finite", *METRICS)
    )


def decompose_kge(pairs: DataFrame) -> DataFrame:
    """Each series' KGE with its three parts, which tell timing, spread and volume errors apart."""
    parts = ("n_finite", "correlation", "variability_ratio", "bias_ratio", "kge")
    return (
        finite_pairs(pairs)
        .groupBy(*SERIES_KEY)
        .agg(*SkillMetrics(OBSERVED, SIMULATED).named(*parts))
    )


def score_in_log_space(pairs: DataFrame) -> DataFrame:
    """Each series' plain NSE beside its skill on ln(1 + flow), where low flows count as much."""
    plain = SkillMetrics(OBSERVED, SIMULATED)
    logged = SkillMetrics("log_observed", "log_simulated")
    return (
        finite_pairs(pairs)
        .withColumns(
            {"log_observed": log_flow(OBSERVED), "log_simulated": log_flow(SIMULATED)}
        )
        .groupBy(*SERIES_KEY)
        .agg(
            plain.n_finite.alias("n_finite"),
            count_if(least(OBSERVED, SIMULATED) < 0).alias("clipped_pairs"),
            plain.nse.alias("nse"),
            logged.nse.alias("log_nse"),
            logged.rmse.alias("log_rmse"),
        )
    )


def score_by_period(pairs: DataFrame) -> DataFrame:
    """Each model's skill by year and season, with subtotals marked `all`, in one scan."""
    scores = ("n", "n_finite", *METRICS)
    levels = [[MODEL, "year", "season"], [MODEL, "year"], [MODEL, "season"], [MODEL]]
    return (
        pairs.withColumns({"year": year(DATE), "season": season(DATE)})
        .groupingSets(levels, *levels[0])
        .agg(*SkillMetrics(OBSERVED, SIMULATED).named(*scores))
        .select(
            MODEL,
            coalesce(format_year(col("year")), lit(ALL)).alias("year_label"),
            coalesce("season", lit(ALL)).alias("season"),
            *scores,
        )
    )


def score_by_flow_regime(pairs: DataFrame) -> DataFrame:
    """Each series' errors at `low`, `middle` and `high` flow, by rank in its own observations."""
    error = forecast_error()
    levels = (
        finite_pairs(pairs)
        .groupBy(*SERIES_KEY, OBSERVED)
        .agg(
            F.count("*").alias("pairs"),
            F.sum(error).alias("error"),
            F.sum(F.abs(error)).alias("absolute_error"),
            F.sum(squared(error)).alias("squared_error"),
        )
    )
    tenfold_rank = 10 * col("rows_below")
    size = col("group_rows")
    regime = (
        when(tenfold_rank < LOW_FLOW_TENTHS * size, "low")
        .when(tenfold_rank >= HIGH_FLOW_TENTHS * size, "high")
        .otherwise("middle")
    )
    count = F.sum("pairs")
    return (
        with_cumulative_weight(levels, OBSERVED, "pairs", SERIES_KEY)
        .groupBy(*SERIES_KEY, regime.alias("regime"))
        .agg(
            count.alias("n_finite"),
            (F.sum(col(OBSERVED) * col("pairs")) / count).alias("mean_observed"),
            (F.sum("error") / count).alias("mean_error"),
            (F.sum("absolute_error") / count).alias("mae"),
            sqrt(F.sum("squared_error") / count).alias("rmse"),
        )
    )


def score_trailing_days(
    pairs: DataFrame, span_days: int = DEFAULT_SPAN_DAYS
) -> DataFrame:
    """Each series' skill on each of its days, over the calendar span that ends there.

    A variance from plain sums of squares loses all its digits on a large river that barely moves,
    so observations are measured from a value inside the span. The calendar is cut into blocks as
    long as a span, and the spans that end in a block use its first observation. They reach back at
    most into the block before, so each day needs two offsets: one for even and one for odd blocks.
    """
    if span_days < 1:
        raise ValueError(f"The span must cover at least one day, not {span_days}")
    series = Window.partitionBy(*SERIES_KEY).orderBy("day")
    span = series.rangeBetween(1 - span_days, 0)
    block = floor(col("day") / span_days)
    count = col("pairs")
    mean = col("mean")
    is_even = block % 2 == 0
    own = mean - col("own_opening")
    upcoming = mean - col("next_opening")

    def scatter(offset: str) -> Column:
        moment = count * col(offset)
        squares = F.sum(col("scatter") + moment * col(offset)).over(span)
        return squares - squared(F.sum(moment).over(span)) / F.sum(count).over(span)

    totals = {
        name: F.sum(name).over(span) for name in ("pairs", "error", "squared_error")
    }
    totals["scatter"] = when(is_even, scatter("even_offset")).otherwise(
        scatter("odd_offset")
    )
    return (
        _aggregate_daily_stats(pairs)
        .withColumn("opening", when(~block.eqNullSafe(lag(block).over(series)), mean))
        .withColumn(
            "own_opening",
            last("opening", ignorenulls=True).over(cumulative_frame(series)),
        )
        .withColumn("next_opening", next_non_null("opening", series))
        .withColumn("even_offset", when(is_even, own).otherwise(upcoming))
        .withColumn("odd_offset", when(is_even, upcoming).otherwise(own))
        .withColumns(totals)
        .select(
            *SERIES_KEY,
            date_from_unix_date("day").alias(DATE),
            count.alias("n_finite"),
            (1 - try_divide("squared_error", "scatter")).alias("nse"),
            sqrt(col("squared_error") / count).alias("rmse"),
            (col("error") / count).alias("mean_error"),
        )
    )


def _aggregate_daily_stats(pairs: DataFrame) -> DataFrame:
    """One row per series and day number. Equal observations give their exact value as the mean."""
    return (
        finite_pairs(pairs)
        .groupBy(*SERIES_KEY, unix_date(DATE).alias("day"))
        .agg(
            F.count("*").alias("pairs"),
            when(has_multiple_values(OBSERVED), avg(OBSERVED))
            .otherwise(F.min(OBSERVED))
            .alias("mean"),
            (squared(population_std(OBSERVED)) * F.count("*")).alias("scatter"),
            F.sum(forecast_error()).alias("error"),
            F.sum(squared(forecast_error())).alias("squared_error"),
        )
    )


def compare_annual_peaks(pairs: DataFrame) -> DataFrame:
    """Per series and year, the size and day of the observed and of the forecast flood peak."""
    days = (
        finite_pairs(pairs)
        .groupBy(*SERIES_KEY, DATE)
        .agg(F.max(OBSERVED).alias(OBSERVED), F.max(SIMULATED).alias(SIMULATED))
    )

    def first_day_of_peak(flow: str) -> Column:
        return min_by(DATE, struct(-col(flow), DATE))

    observed = F.max(OBSERVED)
    simulated = F.max(SIMULATED)
    observed_day = first_day_of_peak(OBSERVED)
    simulated_day = first_day_of_peak(SIMULATED)
    return days.groupBy(*SERIES_KEY, year(DATE).alias("calendar_year")).agg(
        F.count("*").alias("covered_days"),
        observed.alias("observed_peak"),
        simulated.alias("simulated_peak"),
        observed_day.alias("observed_date"),
        simulated_day.alias("simulated_date"),
        datediff(simulated_day, observed_day).alias("timing_days"),
        when(observed > 0, (simulated - observed) / observed).alias("relative_error"),
    )


def score_flood_alerts(pairs: DataFrame, quantile: float = FLOOD_QUANTILE) -> DataFrame:
    """Per series, how well the forecast tells high water: flow above a quantile of its own record.

    The three ratios are the usual ones of a contingency table, null where they divide by zero.
    """
    finite = finite_pairs(pairs)
    # An observed value as the threshold keeps rounding out of the comparisons with it.
    floods = exact_quantile(
        finite, OBSERVED, quantile, "flood_cfs", SERIES_KEY, interpolated=False
    )
    flood, alert = (col(flow) > col("flood_cfs") for flow in (OBSERVED, SIMULATED))
    hits = count_if(flood & alert)
    false_alarms = count_if(~flood & alert)
    return (
        join_summaries(finite, floods, SERIES_KEY)
        .groupBy(*SERIES_KEY, "flood_cfs")
        .agg(
            hits.alias("hits"),
            count_if(flood & ~alert).alias("misses"),
            false_alarms.alias("false_alarms"),
            try_divide(hits, count_if(flood)).alias("hit_rate"),
            try_divide(false_alarms, count_if(alert)).alias("false_alarm_ratio"),
            try_divide(hits, count_if(flood | alert)).alias("critical_success_index"),
        )
    )


def estimate_quantiles(
    pairs: DataFrame, permilles: Sequence[int] = DEFAULT_PERMILLES
) -> DataFrame:
    """Each model's quantiles of observation, forecast and absolute error, from sketches."""
    measures = {
        OBSERVED: col(OBSERVED),
        SIMULATED: col(SIMULATED),
        "abs_error_cfs": F.abs(forecast_error()),
    }
    shares = [permille / 1000 for permille in permilles]
    sketches = [
        percentile_approx(value, shares, _SKETCH_ACCURACY).alias(name)
        for name, value in measures.items()
    ]
    return (
        finite_pairs(pairs)
        .groupBy(MODEL)
        .agg(F.count("*").alias("n_finite"), *sketches)
        .select("*", posexplode(lit(list(permilles))).alias("at", "permille"))
        .select(
            MODEL, "permille", "n_finite", *(get(m, "at").alias(m) for m in measures)
        )
    )
