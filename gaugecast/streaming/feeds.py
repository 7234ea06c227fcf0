"""Streaming tables built from the raw feeds and the forecast log.

Each runs the corresponding batch aggregation in update mode. The aggregates are independent of
arrival order, so each table converges to the batch result regardless of micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trunc

from gaugecast.columns import BASIN, DATE, DAY_KEY, FLOW, PRECIP, TEMP
from gaugecast.operators.days import (
    deduplicate_discharge,
    merge_sources,
    deduplicate_weather,
)
from gaugecast.operators.feed_audits import summarize_monthly_lateness
from gaugecast.operators.scoring import SERIES_KEY, score
from gaugecast.sinks.upserts import REMOVED, by_month
from gaugecast.sources.catalog import filter_catalogued
from gaugecast.sources.discharge import SEQ, parse_readings
from gaugecast.sources.weather import (
    PAYLOAD_ID,
    parse_payloads,
    rejected_payloads,
    explode_weather_days,
)
from gaugecast.streaming.runner import StreamingTable, StreamRunner


def stream_discharge(runner: StreamRunner, raw_readings: DataFrame) -> StreamingTable:
    """Maintain `discharge_days`: each day's first reading, even if it is processed out of order."""
    return runner.upsert(
        "discharge_days", deduplicate_discharge(parse_readings(raw_readings)), DAY_KEY
    )


def stream_weather(runner: StreamRunner, payloads: DataFrame) -> StreamingTable:
    """Maintain `weather_days`, preferring the latest fetch and quarantining invalid payloads."""
    parsed = parse_payloads(payloads)
    weather_table = runner.upsert(
        "weather_days", deduplicate_weather(explode_weather_days(parsed)), DAY_KEY
    )
    try:
        quarantine_query = runner.append("rejected_payloads", rejected_payloads(parsed))
    except Exception:
        weather_table.stop()
        raise
    return StreamingTable(
        weather_table.table, (*weather_table.queries, quarantine_query)
    )


def stream_merged_days(
    runner: StreamRunner,
    raw_readings: DataFrame,
    payloads: DataFrame,
    basins: DataFrame,
) -> StreamingTable:
    """Maintain `merged_days`: daily rows with measured discharge and weather for catalogued basins.

    A stream-stream join is append-only, so it cannot update or delete a row. A single aggregation
    over both streams supports both and keeps only one state row per day.
    """
    readings = parse_readings(raw_readings).filter(col(DATE).isNotNull())
    merged_df = merge_sources(readings, explode_weather_days(parse_payloads(payloads)))
    # A day never loses a source, so rows missing one were never written and need no delete.
    matched_df = merged_df.filter(col(SEQ).isNotNull() & col(PAYLOAD_ID).isNotNull())
    table = runner.table("merged_days", DAY_KEY, {DATE: by_month})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        precip = coalesce(PRECIP, lit(0.0)).alias(PRECIP)
        is_removed = col(FLOW).isNull().alias(REMOVED)
        updates = filter_catalogued(batch_df, basins).select(
            *DAY_KEY, FLOW, precip, TEMP, is_removed
        )
        table.upsert(updates, batch_id)

    return StreamingTable(
        table, (runner.for_each_batch("merged_days", matched_df, process_batch),)
    )


def stream_lateness(runner: StreamRunner, raw_readings: DataFrame) -> StreamingTable:
    """Maintain `feed_lateness`: monthly reading counts and arrival delays per gauge."""
    lateness = summarize_monthly_lateness(parse_readings(raw_readings, "received_at"))
    return runner.upsert("feed_lateness", lateness, (BASIN, "received_month"))


def stream_scores(runner: StreamRunner, pairs: DataFrame) -> StreamingTable:
    """Maintain `monthly_scores` per model and basin.

    The state holds a few statistical moments per row rather than the individual pairs.
    """
    scores = score(pairs, *SERIES_KEY, trunc(DATE, "month").alias("month_start"))
    return runner.upsert("monthly_scores", scores, (*SERIES_KEY, "month_start"))
