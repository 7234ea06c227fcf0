"""SparkSession setup and helpers for concurrency, caching and partitioning."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Each concurrent model fit keeps its own binned copy of the training rows on the executors.
MAX_CONCURRENT_ACTIONS = 6

# Daily rows take about 50 times more space in a sort or a hash table than in Parquet.
STORED_BYTES_PER_TASK = 8_000_000
_TEXT_BYTES_PER_PARQUET_BYTE = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_concurrent_actions = ContextVar("side_by_side", default=1)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to `settings` or spark-submit."""
    builder = SparkSession.builder.appName("gaugecast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    concurrency = _concurrent_actions.get() * min(len(actions), MAX_CONCURRENT_ACTIONS)
    with ThreadPoolExecutor(
        MAX_CONCURRENT_ACTIONS,
        initializer=_concurrent_actions.set,
        initargs=(concurrency,),
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def get_available_cores(spark: SparkSession) -> int:
    """Return the caller's share of the cluster's cores, split among `run_concurrently` actions."""
    return math.ceil(spark.sparkContext.defaultParallelism / _concurrent_actions.get())


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse within the block, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to one partition per core if it has fewer partitions than cores.

    Intended for rows that hold whole documents, which cost far more to parse than to shuffle. A
    large input already has enough partitions and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by `keys` to bound task size in a following aggregation or window.

    This replaces that step's own shuffle, which Spark sizes by cores and compressed bytes, and
    avoids the map-side hash table that Spark would build over a whole file split.
    """
    num_partitions = estimate_partition_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Estimate a partition count from source file sizes; return None if one per core is enough."""
    if rows.isStreaming:
        return None
    stored_bytes = 0
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            size = leaf.relation().sizeInBytes()
            file_format = leaf.relation().toString()
            if file_format in ("parquet", "csv", "json"):
                stored_bytes += (
                    size
                    if file_format == "parquet"
                    else size / _TEXT_BYTES_PER_PARQUET_BYTE
                )
    num_partitions = math.ceil(stored_bytes / STORED_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )
