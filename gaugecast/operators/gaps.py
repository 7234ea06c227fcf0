"""Detect and fill gaps in time series with one row per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from gaugecast.columns import BASIN, DATE, DAY_KEY, FLOW, as_column
from gaugecast.functions.series import (
    date_ordered_window,
    is_last_row,
    next_non_null,
    previous_non_null,
    cumulative_frame,
)
from gaugecast.functions.skill import SkillMetrics
from gaugecast.session import repartition_by_keys

# Discharge is only filled within this many days of a measurement.
MAX_FILL_DISTANCE = 3

# Gap lengths for evaluating interpolation: up to the longest fully filled gap, plus two longer.
TRIAL_GAP_LENGTHS = (1, 3, 6, 10, 20)


def add_missing_dates(
    daily: DataFrame, keys: Sequence[str] = (BASIN,), reach: int | None = None
) -> DataFrame:
    """Add a row of nulls for each missing date between a series' first and last row.

    Each row is exploded into the dates up to the next row, avoiding a calendar join. If `reach` is
    set, only dates within that many days of an existing row are added, bounding the cost per gap.
    """
    step, offset = col("_step"), col("_offset")
    offsets = sequence(lit(0), step - 1)
    if reach is not None:
        edge_offsets = array(
            *map(lit, range(reach + 1)), *(step - n for n in range(reach, 0, -1))
        )
        offsets = when(step > 2 * reach, edge_offsets).otherwise(offsets)
    days_to_next = coalesce(
        datediff(F.lead(DATE).over(date_ordered_window(keys)), DATE), lit(1)
    )
    value_cols = [name for name in daily.columns if name not in (*keys, DATE)]
    return (
        daily.withColumn("_step", days_to_next)
        .withColumn("_offset", explode(offsets))
        .select(
            *keys,
            date_add(DATE, offset).alias(DATE),
            *(when(offset == 0, as_column(name)).alias(name) for name in value_cols),
        )
    )


def interpolate(
    df: DataFrame,
    value_col: str,
    flag_col: str,
    *,
    keys: Sequence[str] = (BASIN,),
    by_days: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Fill nulls in `value_col` by linear interpolation between the nearest non-null values.

    Leading nulls are back-filled and trailing nulls are forward-filled. Distance is measured in
    rows, or calendar days if `by_days`. If `limit` is set, only rows within that distance of a
    non-null value are filled. The new boolean column `flag_col` marks the filled rows.
    """
    window = date_ordered_window(keys)
    value, pos = col(value_col), col("_at")
    prev_value = col("_before")
    prev_pos = col("_before_at")
    next_value = col("_after")
    next_pos = col("_after_at")
    neighbours = {
        "_before": previous_non_null(value_col, window),
        "_before_at": previous_non_null("_known_at", window),
        "_after": next_non_null(value_col, window),
        "_after_at": next_non_null("_known_at", window),
    }
    interpolated = (next_value - prev_value) / (next_pos - prev_pos) * (
        pos - prev_pos
    ) + prev_value
    estimate = coalesce(interpolated, prev_value, next_value)
    if limit is not None:
        estimate = when(least(pos - prev_pos, next_pos - pos) <= limit, estimate)
    return (
        df.withColumn("_at", unix_date(DATE) if by_days else row_number().over(window))
        .withColumn("_known_at", when(value.isNotNull(), pos))
        .withColumns(neighbours)
        .withColumn(flag_col, value.isNull() & estimate.isNotNull())
        .withColumn(value_col, coalesce(value, estimate))
        .drop("_at", "_known_at", *neighbours)
    )


def fill_discharge(daily: DataFrame, keys: Sequence[str] = (BASIN,)) -> DataFrame:
    """Interpolate discharge near measured days, flag it as `filled`, and drop remaining nulls."""
    filled = interpolate(
        daily, FLOW, "filled", keys=keys, by_days=True, limit=MAX_FILL_DISTANCE
    )
    return filled.filter(col(FLOW).isNotNull())


def repair_discharge(daily: DataFrame) -> DataFrame:
    """Fill gaps of up to six days in each gauge's daily series and partially fill longer ones."""
    series = repartition_by_keys(daily.select(*DAY_KEY, FLOW), BASIN)
    return fill_discharge(add_missing_dates(series, reach=MAX_FILL_DISTANCE))


def list_gaps(daily: DataFrame) -> DataFrame:
    """Return one row per discharge gap, with the number of days that `repair_discharge` fills.

    `kind` is the gap's position in the gauge's series: `leading`, `inner`, `trailing`, or
    `whole` if the gauge has only null values.
    """
    window = date_ordered_window()
    has_value = col(FLOW).isNotNull()
    has_prev_value = col("last_measured").isNotNull()
    # Each gap is derived from the first measured day after it, or from the last row of the series.
    boundary_rows = daily.withColumns(
        {
            "record_start": first(DATE).over(cumulative_frame(window)),
            "last_measured": previous_non_null(when(has_value, col(DATE)), window),
            "ends_record": is_last_row(window),
        }
    ).filter(has_value | col("ends_record"))
    start = coalesce(date_add("last_measured", 1), "record_start")
    end = date_sub(DATE, has_value.cast("int"))
    length = datediff(end, start) + 1
    kind = (
        when(has_prev_value & has_value, "inner")
        .when(has_value, "leading")
        .when(has_prev_value, "trailing")
        .otherwise("whole")
    )
    measured_sides = has_prev_value.cast("int") + has_value.cast("int")
    return boundary_rows.filter(length > 0).select(
        BASIN,
        start.alias("gap_start"),
        end.alias("gap_end"),
        length.alias("gap_days"),
        kind.alias("kind"),
        least(length, MAX_FILL_DISTANCE * measured_sides).alias("filled_days"),
    )


def score_gap_fills(
    daily: DataFrame, gap_lengths: Sequence[int] = TRIAL_GAP_LENGTHS
) -> DataFrame:
    """Score linear interpolation at the midpoint of simulated gaps, per gauge and gap length.

    Gaps are simulated by masking the interior of every sufficiently long run of measured days.
    """
    if min(gap_lengths) < 1:
        raise ValueError(
            f"A gap is at least one day long, unlike some of {gap_lengths}"
        )
    window = date_ordered_window()

    def simulate_gap(length: int) -> Column:
        lag, lead = (length + 1) // 2, length // 2 + 1
        span = datediff(F.lead(DATE, lead).over(window), F.lag(DATE, lag).over(window))
        prev_flow = F.lag(FLOW, lag).over(window)
        next_flow = F.lead(FLOW, lead).over(window)
        estimate = when(
            span == length + 1, prev_flow + (next_flow - prev_flow) * lag / (length + 1)
        )
        return struct(lit(length).alias("gap_days"), estimate.alias("estimate"))

    skill = SkillMetrics(FLOW, "estimate")
    return (
        daily.filter(col(FLOW).isNotNull())
        .select(
            BASIN,
            FLOW,
            array(*map(simulate_gap, sorted(set(gap_lengths)))).alias("trials"),
        )
        .select(BASIN, FLOW, inline("trials"))
        .filter(col("estimate").isNotNull())
        .groupBy(BASIN, "gap_days")
        .agg(*skill.named("n", "nse", "rmse", "mae"))
    )
