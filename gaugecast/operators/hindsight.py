"""Compare the data available at forecast time with the gap-filled series used for training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)

from gaugecast.columns import BASIN, DATE, DAY_KEY, FLOW
from gaugecast.operators.days import first_reading_aggs
from gaugecast.operators.feed_audits import MAX_USEFUL_DELAY
from gaugecast.operators.gaps import (
    MAX_FILL_DISTANCE,
    fill_discharge,
    add_missing_dates,
)
from gaugecast.session import repartition_by_keys
from gaugecast.sources.discharge import SEQ

TRAILING_DAYS = 30


def get_point_in_time_measurements(readings: DataFrame) -> DataFrame:
    """Return the measurements available at the forecast cutoff for each day of the repaired series.

    A measurement is a day's first reading, if non-null. It is available from its own date or the
    day before its `received_at`, whichever is later. An arrival event is added to the basin's
    timeline on that date, so the as-of lookup is a running maximum and needs no join. All windows
    share one shuffle and process at most two rows per day.
    """
    received_date = min_by("received_at", SEQ).cast("date")
    known_from = greatest(col(DATE), date_sub(received_date, MAX_USEFUL_DELAY))
    grouped = repartition_by_keys(readings, *DAY_KEY).groupBy(*DAY_KEY)
    daily = repartition_by_keys(
        grouped.agg(*first_reading_aggs(), known_from.alias("known_from")), BASIN
    )
    measurement = when(~col("filled"), struct(DATE, FLOW, "known_from"))

    trailing_window = (
        Window.partitionBy(BASIN)
        .orderBy(unix_date(DATE))
        .rangeBetween(-TRAILING_DAYS, -1)
    )
    known_flows = F.filter("month", lambda x: x["known_from"] <= col(DATE))[FLOW]
    total_flow = aggregate("month", lit(0.0), lambda acc, flow: acc + flow)

    is_arrival = col("is_arrival")
    arrival_flags = when(col("filled"), lit([False])).otherwise(lit([False, True]))
    event_date = when(is_arrival, col("known_from")).otherwise(col(DATE))
    latest = F.max(when(is_arrival, measurement)).over(
        Window.partitionBy(BASIN).orderBy(event_date)
    )
    return (
        fill_discharge(add_missing_dates(daily.drop(SEQ), reach=MAX_FILL_DISTANCE))
        .withColumn("month", collect_list(measurement).over(trailing_window))
        .withColumn("month", known_flows)
        .withColumns({"days": size("month"), "total": total_flow})
        .withColumn("is_arrival", explode(arrival_flags))
        .withColumn("latest", latest)
        .filter(~is_arrival)
        .select(
            *DAY_KEY,
            col(FLOW).alias("hindsight_cfs"),
            col("latest")[DATE].alias("known_date"),
            col("latest")[FLOW].alias("known_cfs"),
            datediff(DATE, col("latest")[DATE]).alias("stale_days"),
            col("days").cast("long").alias(f"known_days_{TRAILING_DAYS}d"),
            try_divide("total", "days").alias(f"known_mean_{TRAILING_DAYS}d"),
        )
    )
