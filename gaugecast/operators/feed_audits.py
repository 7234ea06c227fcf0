"""Audit the raw feeds for malformed, duplicate, revised, late and unmatched records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    max_by,
    min_by,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
    year,
)

from gaugecast.columns import BASIN, DATE, DAY_KEY, FLOW
from gaugecast.functions.dates import format_year
from gaugecast.operators.days import first_reading_aggs
from gaugecast.session import repartition_by_keys
from gaugecast.sources.discharge import SEQ

# A reading that arrives more than this many days after its date misses the next-day forecast.
MAX_USEFUL_DELAY = 1

# A sketch keeps 2^14 hashes: smaller counts are exact, larger ones have a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_reading_quality(readings: DataFrame) -> DataFrame:
    """Count undated and duplicate readings, and days with null or negative values, per gauge."""
    daily = readings.groupBy(*DAY_KEY).agg(
        *first_reading_aggs(), count("*").alias("sent")
    )
    has_date = col(DATE).isNotNull()
    reading_count = col("sent")
    return daily.groupBy(BASIN).agg(
        F.sum(reading_count).alias("readings"),
        F.sum(when(has_date, 0).otherwise(reading_count)).alias("undated"),
        count(DATE).alias("day_count"),
        F.sum(when(has_date, reading_count - 1).otherwise(0)).alias("repeats"),
        count_if(has_date & col(FLOW).isNull()).alias("days_without_value"),
        count_if(has_date & (col(FLOW) < 0)).alias("negative_days"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )


def find_ignored_revisions(readings: DataFrame) -> DataFrame:
    """Return the days where the retained first reading differs from the latest non-null one."""
    distinct_values = (
        readings.filter(col(DATE).isNotNull())
        .groupBy(*DAY_KEY, FLOW)
        .agg(F.min(SEQ).alias("first_seq"), F.max(SEQ).alias("last_seq"))
    )
    non_null_seq = when(col(FLOW).isNotNull(), col("last_seq"))
    first_flow = min_by(FLOW, "first_seq")
    latest_flow = max_by(FLOW, non_null_seq)
    daily = distinct_values.groupBy(*DAY_KEY).agg(
        first_flow.alias("kept_cfs"),
        latest_flow.alias("latest_cfs"),
        F.max(non_null_seq).alias("latest_seq"),
        (latest_flow - first_flow).alias("change_cfs"),
        count(FLOW).alias("distinct_values"),
    )
    return daily.filter(
        "latest_cfs IS NOT NULL AND kept_cfs IS DISTINCT FROM latest_cfs"
    )


def summarize_monthly_lateness(readings: DataFrame) -> DataFrame:
    """Summarize reading counts and arrival delays per gauge and `received_at` month."""
    received_date = col("received_at").cast("date")
    delay = datediff(received_date, DATE)
    return readings.groupBy(
        BASIN, trunc(received_date, "month").alias("received_month")
    ).agg(
        count("*").alias("readings"),
        count_if(col(DATE).isNull()).alias("undated"),
        count_if(delay > MAX_USEFUL_DELAY).alias("late_readings"),
        F.max(delay).alias("max_delay_days"),
    )


def estimate_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct gauge and gauge-day counts per year and over `all` years.

    Only theta sketches are shuffled. Each retains the smallest hashes of its keys, so the
    estimates are unaffected by duplicates or row order.
    """
    hashes = {"basin_count": xxhash64(BASIN), "basin_day_count": xxhash64(*DAY_KEY)}
    sketches = [
        theta_sketch_agg(key, _SKETCH_BITS).alias(name) for name, key in hashes.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(n, _SKETCH_BITS)).alias(n) for n in hashes
    ]
    counts = [coalesce(F.sum("readings"), lit(0)).alias("readings"), *estimates]
    # A rollup of empty input has no grand total, so add a placeholder row to guarantee one.
    total_row = readings.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("year_label")
    )
    return (
        readings.filter(col(DATE).isNotNull())
        .groupBy(year(DATE).alias("year"))
        .agg(count("*").alias("readings"), *sketches)
        .withColumn("year_label", explode(array(format_year(col("year")), lit("all"))))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("year_label")
        .agg(*counts)
    )


def summarize_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each parsed payload's `days` by their span and their missing values."""
    days = col("days")

    def count_nulls(field: str) -> Column:
        return array_size(F.filter(days[field], lambda value: value.isNull())).cast(
            "long"
        )

    return payloads.select(
        *payloads.drop("days").columns,
        array_size(days).cast("long").alias("day_count"),
        array_min(days[DATE]).alias("first_date"),
        array_max(days[DATE]).alias("last_date"),
        count_nulls("precip_mm").alias("missing_precip"),
        count_nulls("temp_c").alias("missing_temp"),
    )


def compute_yearly_overlap(discharge: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the days present in both sources or in only one, per basin and year."""
    has_flow = col("has_flow")
    has_weather = col("has_weather")
    is_flow = col("is_flow")
    tagged_keys = discharge.select(*DAY_KEY, lit(True).alias("is_flow")).union(
        weather.select(*DAY_KEY, lit(False))
    )
    daily = (
        repartition_by_keys(tagged_keys, *DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(bool_or(is_flow).alias("has_flow"), bool_or(~is_flow).alias("has_weather"))
    )
    return daily.groupBy(BASIN, year(DATE).alias("calendar_year")).agg(
        count_if(has_flow & has_weather).alias("both_days"),
        count_if(~has_weather).alias("discharge_only"),
        count_if(~has_flow).alias("weather_only"),
    )
