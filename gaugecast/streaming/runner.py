"""Start streaming queries that store their tables and checkpoints in one output directory."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugecast.sinks.folders import exists
from gaugecast.sinks.outputs import Outputs
from gaugecast.sinks.upserts import KeyedTable, Partitioning, by_month

# Late data is always accepted, so no watermark can evict state and it grows with the table.
# RocksDB keeps state off-heap, and changelog checkpointing keeps commits proportional to the batch.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_ADAPTIVE = "spark.sql.adaptive.enabled"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingTable:
    """A table and the streaming queries that write to it."""

    table: KeyedTable
    queries: tuple[StreamingQuery, ...]

    def result(self) -> DataFrame:
        """Wait for all queries to terminate, then read the table. If one fails, stop the others."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. Restarting in the same directory resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


class StreamRunner:
    """Starts queries whose tables and checkpoints share a directory to keep them consistent.

    Without a trigger `interval`, such as `5 minutes`, a query processes available data and stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        interval: str | None = None,
    ) -> None:
        self._spark = spark
        self.outputs = Outputs(spark, output_dir)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def has_started(self) -> bool:
        """Return whether the output directory already contains checkpoints."""
        return exists(self._spark, self.outputs.path("checkpoints"))

    def table(
        self, name: str, keys: tuple[str, ...], partitioning: Partitioning
    ) -> KeyedTable:
        """Return the named table in the output directory."""
        return KeyedTable(self._spark, self.outputs.path(name), keys, partitioning)

    def upsert(
        self, name: str, updates: DataFrame, keys: tuple[str, ...]
    ) -> StreamingTable:
        """Upsert the changed rows from each micro-batch of a streaming aggregation.

        The last column in `keys` must be a date. The table is partitioned by its month.
        """
        table = self.table(name, keys, {keys[-1]: by_month})
        return StreamingTable(
            table, (self.for_each_batch(name, updates, table.upsert),)
        )

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call `process_batch` with each batch and its ID. A restart may replay the last batch."""

        def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable AQE in their own session, but the batch is already planned.
            # The writes need AQE to size their output files.
            conf = batch_df.sparkSession.conf
            previous_value = conf.get(_ADAPTIVE)
            conf.set(_ADAPTIVE, "true")
            try:
                process_batch(batch_df, batch_id)
            finally:
                conf.set(_ADAPTIVE, previous_value)

        return self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_with_aqe)
        )

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append each row exactly once to a Parquet table."""
        writer = df.writeStream.format("parquet").option(
            "path", self.outputs.path(name)
        )
        return self._start(name, writer)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = self.outputs.path(f"checkpoints/{name}")
        with _start_lock, _state_store_defaults(self._spark):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**self._trigger)
                .start()
            )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
