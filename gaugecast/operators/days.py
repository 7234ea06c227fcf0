"""Deduplicate resent and refetched feed records to one row per basin and date.

These are plain aggregations on (basin, date), so a high-volume gauge is spread across many keys
and downstream per-basin windows never process raw rows. They also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from gaugecast.columns import DATE, DAY_KEY, FLOW, PRECIP, TEMP
from gaugecast.session import repartition_by_keys
from gaugecast.sources.discharge import SEQ
from gaugecast.sources.weather import PAYLOAD_ID


def first_reading_aggs() -> list[Column]:
    """Return aggregates that select the first reading received, even if its value is null."""
    return [F.min(SEQ).alias(SEQ), min_by(FLOW, SEQ).alias(FLOW)]


def latest_weather_aggs() -> list[Column]:
    """Aggregates that keep the whole day of the newest payload, even with missing values."""
    measures = [max_by(name, PAYLOAD_ID).alias(name) for name in (PRECIP, TEMP)]
    return [*measures, F.max(PAYLOAD_ID).alias(PAYLOAD_ID)]


def deduplicate_discharge(readings: DataFrame) -> DataFrame:
    """Keep the first reading per basin and date with a `readings` count. Drop null dates."""
    dated_readings = repartition_by_keys(
        readings.filter(col(DATE).isNotNull()), *DAY_KEY
    )
    return dated_readings.groupBy(*DAY_KEY).agg(
        *first_reading_aggs(), count("*").alias("readings")
    )


def deduplicate_weather(weather: DataFrame) -> DataFrame:
    """Keep the latest weather per basin and date with a count of the `versions` fetched."""
    grouped = repartition_by_keys(weather, *DAY_KEY).groupBy(*DAY_KEY)
    return grouped.agg(*latest_weather_aggs(), count("*").alias("versions"))


def merge_sources(*sources: DataFrame) -> DataFrame:
    """Combine the first reading and the latest weather for each basin and date.

    Performs both deduplications and their full outer join in a single shuffle. `seq` is null on
    days without a reading, and `payload_id` on days without weather. The result can be merged
    incrementally with later batches, and merging a batch is idempotent.
    """
    combined = sources[0]
    for source in sources[1:]:
        combined = combined.unionByName(source, allowMissingColumns=True)
    return (
        repartition_by_keys(combined, *DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(*first_reading_aggs(), *latest_weather_aggs())
    )
