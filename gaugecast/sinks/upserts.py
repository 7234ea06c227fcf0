"""Upserts into partitioned Parquet, for streams and incremental loads."""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lit,
    month,
    pmod,
    row_number,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from gaugecast.operators.joins import split_by_bloom_filter
from gaugecast.sinks.folders import ManagedFolders, glob_paths

# Optional boolean tombstone column in an upsert: true deletes the row with that key.
REMOVED = "_removed"
# Version of the upsert that last wrote the row.
VERSION = "_version"

KEY_BUCKETS = 16

# Maps a subset of the key columns to partition transforms that return low-cardinality integers.
Partitioning = Mapping[str, Callable[[str], Column]]

_PART = "part"


def by_month(day: str) -> Column:
    """Return a yyyyMM partition value, such as 202403."""
    return year(day) * 100 + month(day)


def by_bucket(key: str) -> Column:
    """Hash `key` into a fixed number of buckets."""
    return pmod(xxhash64(key), lit(KEY_BUCKETS))


class KeyedTable:
    """A merge-on-read table with one row per key. Each partition is a snapshot plus later deltas.

    An upsert writes only its own rows to a new versioned folder and is committed once Spark writes
    the `_SUCCESS` marker. Data is never rewritten in place, so an interruption loses nothing, and
    replays are detected by version, making upserts idempotent. A partition is compacted into a new
    snapshot once it has `snapshot_every` live segments (snapshot or delta folders); others are not
    touched. The next upsert deletes the superseded segments, but only those that this instance
    wrote. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: tuple[str, ...],
        partitioning: Partitioning,
        snapshot_every: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._partitioning = partitioning
        self._snapshot_every = snapshot_every
        self._schema: StructType | None = None
        self._own = ManagedFolders(spark, path)

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before the first upsert."""
        return max(map(_parse_version, self._finished_folders()), default=None)

    def upsert(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Insert, update or delete rows by key. Keys must be unique within `changes`.

        A stream passes its batch id as `version`; otherwise the next version is used. Returns the
        stored rows that this version inserted or updated.
        """
        latest_version = self.version
        next_version = 0 if latest_version is None else latest_version + 1
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"{self._path} is past version {version}; was a checkpoint lost?"
            )
        if version < next_version:
            # A replayed batch must still be fully consumed, or Spark does not commit its state.
            changes.write.format("noop").mode("append").save()
        else:
            is_removed = col(REMOVED) if REMOVED in changes.columns else lit(False)
            versioned_df = changes.withColumns(
                {
                    REMOVED: is_removed.eqNullSafe(True),
                    VERSION: lit(version).cast("long"),
                }
            )
            if latest_version is None:
                versioned_df.limit(0).write.parquet(
                    posixpath.join(self._path, "schema"), mode="overwrite"
                )
            self._write(versioned_df, f"{version:012d}-changes")

        partitions = self._live_pieces().values()
        folder = f"{version:012d}-changes"
        self._own.remove_all_but(
            [folder, *(segment for segments in partitions for segment in segments)]
        )
        if to_compact := [
            segments for segments in partitions if len(segments) >= self._snapshot_every
        ]:
            self._write(self._current(to_compact), f"{version:012d}-snapshot")
        written_df = self._scan(
            glob_paths(self._spark, self._path, f"{folder}/{_PART}=*")
        )
        return written_df.filter(~col(REMOVED)).drop(REMOVED, VERSION)

    def read(
        self, with_version: bool = False, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows. The result stays valid and unchanged through one more upsert.

        If `near` is given, prune the read to partitions that could contain its rows, based on
        whichever partitioning columns it has.
        """
        if self.version is None:
            raise FileNotFoundError(f"Nothing has been written to {self._path} yet")
        live_segments = self._live_pieces()
        if near is not None:
            partition_columns = list(self._partitioning)
            pruning_columns = [
                name for name in partition_columns if name in near.columns
            ]
            partition_values = {
                row[0]
                for row in near.select(self._partition(pruning_columns))
                .distinct()
                .collect()
            }
            live_segments = {
                partition: segments
                for partition, segments in live_segments.items()
                if "_".join(
                    partition.split("_")[partition_columns.index(name)]
                    for name in pruning_columns
                )
                in partition_values
            }
        current_df = self._current(live_segments.values()).drop(REMOVED)
        return current_df if with_version else current_df.drop(VERSION)

    def has_partition(self) -> Column:
        """Return a predicate for whether a row's partition exists yet. If not, its key is new."""
        return self._partition(self._partitioning).isin(list(self._live_pieces()))

    def superseded(self) -> list[str]:
        """List superseded segment paths. Those from earlier runs are left to a retention job."""
        live_segments = {
            segment for segments in self._live_pieces().values() for segment in segments
        }
        return [
            posixpath.join(self._path, segment)
            for segment in self._pieces()
            if segment not in live_segments
        ]

    def _partition(self, columns: Iterable[str]) -> Column:
        return concat_ws(
            "_", *(self._partitioning[name](name).cast("string") for name in columns)
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        rebalanced_df = df.withColumn(_PART, self._partition(self._partitioning)).hint(
            "rebalance", _PART
        )
        writer = rebalanced_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self._own.claim(folder), mode="overwrite", partitionBy=_PART)

    def _finished_folders(self) -> set[str]:
        return set(
            map(posixpath.dirname, glob_paths(self._spark, self._path, "*-*/_SUCCESS"))
        )

    def _pieces(self) -> list[str]:
        """List the segments (partition subfolders) of all committed folders, oldest first."""
        committed_folders = self._finished_folders()
        segments = glob_paths(self._spark, self._path, f"*-*/{_PART}=*")
        return [
            segment
            for segment in segments
            if posixpath.dirname(segment) in committed_folders
        ]

    def _live_pieces(self) -> dict[str, list[str]]:
        """Map each partition to its segments, starting from its latest snapshot."""
        live_segments = defaultdict(list)
        for segment in self._pieces():
            folder, _, partition = segment.partition(f"/{_PART}=")
            live_segments[partition] = (
                [segment]
                if folder.endswith("snapshot")
                else [*live_segments[partition], segment]
            )
        return live_segments

    def _scan(self, segments: list[str]) -> DataFrame:
        schema_path = posixpath.join(self._path, "schema")
        self._schema = self._schema or self._spark.read.parquet(schema_path).schema
        paths = [posixpath.join(self._path, segment) for segment in segments] or [
            schema_path
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _current(self, partitions: Iterable[list[str]]) -> DataFrame:
        df = self._scan([segments[0] for segments in partitions])
        if delta_segments := [
            segment for segments in partitions for segment in segments[1:]
        ]:
            version_rank = row_number().over(
                Window.partitionBy(*self._keys).orderBy(desc(VERSION))
            )
            changes = self._scan(delta_segments)
            latest_changes = (
                changes.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
            )
            candidate_df, unmatched_df = split_by_bloom_filter(df, changes, self._keys)
            retained_df = candidate_df.join(latest_changes, self._keys, "left_anti")
            df = latest_changes.unionByName(retained_df).unionByName(unmatched_df)
        return df.filter(~col(REMOVED))


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
