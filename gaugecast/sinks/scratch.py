"""Scratch tables stored in the cluster's shared checkpoint folder to survive executor loss."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugecast.sinks.folders import make_temporary_folder, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame as a scratch table and returns that table.
Store = Callable[[DataFrame], DataFrame]

_setup_lock = threading.Lock()


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting it up for `checkpoint()` if needed.

    Only a local session may leave it unset: on a cluster, a local temporary folder would not be
    shared between nodes.
    """
    context = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="gaugecast-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted on application exit."""
    return make_temporary_folder(spark, ensure_checkpoint_folder(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write `frame` to a scratch table and return that table.

    Later steps can reread it with pruning and pushdown. Spark also gets accurate size statistics,
    so a join broadcasts it if it is under the session's threshold and shuffles it otherwise.
    """
    return _store(make_scratch_folder(frame.sparkSession), frame)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are deleted when the block exits."""
    with temporary_folder(spark, ensure_checkpoint_folder(spark)) as folder:
        yield partial(_store, folder)


def _store(folder: str, frame: DataFrame) -> DataFrame:
    path = posixpath.join(folder, uuid.uuid4().hex)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
