"""Streaming tables that depend on each basin's date order: current state and forecasts.

In-order records only extend their basin's recent history. A late record shifts all subsequent
lags and changes wetness from that date on, so all daily records are also persisted, and only the
affected basin is recomputed from its full history. Both paths use the batch feature code.
Redelivered duplicates are dropped first, so they cost only a lookup.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, greatest, lit, row_number, year

from gaugecast.columns import BASIN, DATE, DAY_KEY, FLOW, PRED, WETNESS
from gaugecast.functions.series import date_ordered_window, cumulative_frame
from gaugecast.incremental.history import HistoryStore
from gaugecast.models.boosting import Forecaster
from gaugecast.operators.features import (
    IS_COMPLETE,
    ROLLING_FEATURES,
    derive_features,
    derive_latest_features,
)
from gaugecast.operators.panel import clean_panel
from gaugecast.operators.wetness import with_wetness
from gaugecast.session import cached
from gaugecast.sinks.upserts import REMOVED, KeyedTable, by_bucket, by_month
from gaugecast.streaming.runner import StreamingTable, StreamRunner

# Running count of days in a basin's history, including the current row.
DAY_COUNT = "day_count"
# Earliest changed date for a basin in the current batch.
_CHANGED_FROM = "changed_from"


def follow_basin_state(runner: StreamRunner, records: DataFrame) -> StreamingTable:
    """Maintain `basin_state`: each basin's latest discharge, rolling features and wetness."""

    def compute_current_state(histories: DataFrame) -> DataFrame:
        return derive_latest_features(histories).select(
            BASIN,
            DAY_COUNT,
            col(DATE).alias("last_date"),
            FLOW,
            *ROLLING_FEATURES,
            WETNESS,
        )

    table = runner.table("basin_state", (BASIN,), {BASIN: by_bucket})
    return _stream_histories(
        runner, "basin_state", records, table, compute_current_state
    )


def stream_forecasts(
    runner: StreamRunner, records: DataFrame, model: Forecaster, start_date: date
) -> StreamingTable:
    """Maintain `forecasts`: a next-day forecast for each complete day from `start_date` on.

    A late record updates subsequent forecasts and deletes those whose features become incomplete.
    """

    def recompute_forecasts(histories: DataFrame) -> DataFrame:
        is_affected = col(DATE) >= greatest(_CHANGED_FROM, lit(start_date))
        # Score rows to be deleted with placeholder values, so one pass yields upserts and deletes.
        features_df = (
            derive_features(histories).filter(is_affected).fillna(0.0, model.features)
        )
        return model.predict(features_df).select(
            *DAY_KEY, FLOW, PRED, (~col(IS_COMPLETE)).alias(REMOVED)
        )

    table = runner.table("forecasts", DAY_KEY, {DATE: by_month})
    return _stream_histories(runner, "forecasts", records, table, recompute_forecasts)


def _stream_histories(
    runner: StreamRunner,
    name: str,
    records: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingTable:
    # New records touch only the current year's partitions, and recomputing a basin reads one bucket.
    daily_table = runner.table(f"{name}_days", DAY_KEY, {DATE: year, BASIN: by_bucket})
    history_store = HistoryStore(
        records.sparkSession, runner.outputs.path(f"{name}_history")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(clean_panel(batch_df)) as cleaned_df:
            updates = daily_table.upsert(
                history_store.without_repeats(cleaned_df, daily_table), batch_id
            )
        affected_basins = updates.groupBy(BASIN).agg(F.min(DATE).alias(_CHANGED_FROM))
        with cached(
            _get_affected_histories(
                updates, affected_basins, daily_table, history_store
            )
        ) as histories:
            table.upsert(transform(histories.join(affected_basins, BASIN)), batch_id)
            history_store.save(histories, batch_id)

    return StreamingTable(table, (runner.for_each_batch(name, records, process_batch),))


def _get_affected_histories(
    updates: DataFrame,
    affected_basins: DataFrame,
    daily_table: KeyedTable,
    history_store: HistoryStore,
) -> DataFrame:
    """Return each affected basin's history, in full or from a month before its earliest change.

    If a batch is replayed after its history was saved, all its records are treated as late, which
    is slower but gives the same result.
    """
    if history_store.is_empty():
        histories = with_wetness(updates)
    else:
        is_late = col(_CHANGED_FROM) <= col("last_date")
        late_basins = affected_basins.join(history_store.last_dates(), BASIN).filter(
            is_late
        )
        histories = history_store.extended_by(
            updates.join(late_basins, BASIN, "left_anti")
        )
        if not late_basins.isEmpty():
            recomputed_df = with_wetness(
                daily_table.read(near=late_basins).join(late_basins, BASIN, "left_semi")
            )
            histories = histories.unionByName(recomputed_df, allowMissingColumns=True)

    window = date_ordered_window()
    stored_count = col(DAY_COUNT) if DAY_COUNT in histories.columns else lit(None)
    first_count = coalesce(first(stored_count).over(cumulative_frame(window)), lit(1))
    day_count = first_count + row_number().over(window) - 1
    return histories.withColumn(DAY_COUNT, day_count.cast("long"))
