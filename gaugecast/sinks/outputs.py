"""Writer for a job's output folder."""

import os
import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugecast.session import run_concurrently
from gaugecast.sinks.scratch import make_scratch_folder


class Outputs:
    """Writes named outputs under one folder, or under a scratch folder if none is given.

    A rerun overwrites each output, whether complete or partial, and leaves the rest of the folder
    untouched. Every write returns the output read back from storage, so callers see the saved data.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike | None = None
    ) -> None:
        self._spark = spark
        self.folder = (
            make_scratch_folder(spark) if folder is None else os.fspath(folder)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return posixpath.join(self.folder, name)

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table."""
        df.write.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def tables(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write Parquet tables concurrently, so small reports do not leave the cluster idle."""
        writes = [partial(self.table, name, df) for name, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self._spark, writes), strict=True))

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write one JSON record per row, keeping null fields so all records share a schema."""
        df.write.json(self.path(name), mode="overwrite", ignoreNullFields=False)
        return self._spark.read.schema(df.schema).json(self.path(name), mode="FAILFAST")
