"""Encode training rows as compact blocks of per-feature bin indices and labels."""

import math
import mmap
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, lit, pmod, posexplode, xxhash64

from gaugecast.columns import DAY_KEY

# A task processes a few blocks at a time, so this bounds its memory usage.
BLOCK_ROWS = 200_000

_MIN_QUANTILE_SAMPLE_ROWS = 10_000
# Smaller blocks stay in memory because spilling them is not worth the overhead.
_MIN_FILE_ROWS = 10_000


@dataclass(frozen=True)
class ArrayFile:
    """An on-disk array, memory-mapped on access so that only the parts in use are read."""

    path: str
    shape: tuple[int, ...]
    dtype: np.dtype

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        with open(self.path, "rb", buffering=0) as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        header_size = len(buffer) - math.prod(self.shape) * self.dtype.itemsize
        values = np.asarray(
            np.ndarray(self.shape, self.dtype, buffer, header_size), dtype
        )
        return values.copy() if copy else values


class Block(NamedTuple):
    """Bin indices and residuals for a batch of rows, stored in memory or on disk.

    Spilled bins also have a row-major copy in `by_row`, since a pass scans a few features but also
    gathers whole rows.
    """

    source: np.ndarray | ArrayFile
    residuals: np.ndarray | ArrayFile
    ends_share: bool
    by_row: np.ndarray | ArrayFile | None = None

    def bins(self) -> np.ndarray:
        """Return the bin indices with shape (features, rows)."""
        return np.asarray(self.source)

    def bins_of(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the bin indices of the given rows, with shape (features, rows)."""
        if self.by_row is None:
            return self.bins().take(row_indices, 1)
        return np.asarray(self.by_row).take(row_indices, 0).T

    def opened(self) -> "Block":
        """Return the block with its on-disk arrays memory-mapped."""
        return Block(
            *(
                np.asarray(field) if isinstance(field, ArrayFile) else field
                for field in self
            )
        )


def spill_if_large(values: np.ndarray, spill_dir: str | None) -> np.ndarray | ArrayFile:
    """Spill a large array to a new file in `spill_dir`, if given; otherwise return it unchanged."""
    if spill_dir is None or max(values.shape) < _MIN_FILE_ROWS:
        return values
    os.makedirs(spill_dir, exist_ok=True)
    path = os.path.join(spill_dir, f"{uuid.uuid4().hex}.npy")
    np.save(path, np.ascontiguousarray(values))
    return ArrayFile(path, values.shape, values.dtype)


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], row_count: int, max_bins: int
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds, in ascending order.

    As in MLlib, these are quantiles of a sample of about `max_bins` squared rows. Rows are sampled
    by key hash, so the edges do not depend on partitioning or row order.
    """
    stride = max(1, row_count // max(max_bins**2, _MIN_QUANTILE_SAMPLE_ROWS))
    sample = df.where(pmod(xxhash64(*DAY_KEY), lit(stride)) == 0)
    values = sample.select(posexplode(array(*features)).alias("feature", "value"))

    def compute_feature_edges(group: pd.DataFrame) -> pd.DataFrame:
        edges = _equal_frequency_edges(group["value"].to_numpy(), max_bins)
        return pd.DataFrame({"feature": group["feature"][:1], "edges": [edges]})

    by_feature = values.groupBy("feature")
    edges_by_feature = dict(
        by_feature.applyInPandas(
            compute_feature_edges, "feature int, edges array<double>"
        ).collect()
    )
    return [np.array(edges_by_feature.get(i, []), float) for i in range(len(features))]


def build_binned_blocks(
    examples: DataFrame,
    edges: Sequence[np.ndarray],
    num_partitions: int,
    spill_dir: str | None = None,
) -> RDD:
    """Bin `examples`, whose last column is the label, into blocks across `num_partitions`.

    The bins make up most of a block and never change. Given a `spill_dir` mounted on all
    executors, they are spilled there, since Python reads a file far faster than a cached partition.
    """
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            bins = np.array(list(map(np.searchsorted, edges, values)), bin_dtype)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def merge_chunks(chunks: list[Row], is_last_in_partition: bool) -> Block:
        bins = [
            np.frombuffer(chunk.bins, bin_dtype).reshape(len(edges), -1)
            for chunk in chunks
        ]
        labels = [np.frombuffer(chunk.labels) for chunk in chunks]
        by_feature = spill_if_large(bins := np.hstack(bins), spill_dir)
        by_row = (
            spill_if_large(bins.T, spill_dir)
            if isinstance(by_feature, ArrayFile)
            else None
        )
        return Block(by_feature, np.hstack(labels), is_last_in_partition, by_row)

    def decode_partition(encoded_chunks: Iterable[Row]) -> Iterator[Block]:
        chunks, buffered_rows = [], 0
        for chunk in encoded_chunks:
            if buffered_rows >= BLOCK_ROWS:
                yield merge_chunks(chunks, is_last_in_partition=False)
                chunks, buffered_rows = [], 0
            chunks.append(chunk)
            buffered_rows += np.frombuffer(chunk.labels).size
        if chunks:
            yield merge_chunks(chunks, is_last_in_partition=True)

    encoded_df = examples.mapInArrow(
        encode_batches, "bins binary, labels binary"
    ).repartition(num_partitions)
    return encoded_df.rdd.mapPartitions(decode_partition)


def _equal_frequency_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute equal-frequency bin edges. A frequent value, such as zero rain, uses only one bin."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    while counts.max() > (rows_per_bin := math.ceil(counts.sum() / max_bins)):
        counts = np.minimum(counts, rows_per_bin)
    edge_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, max_bins) * counts.sum() / max_bins
    )
    return np.unique(midpoints.take(edge_indices, mode="clip"))
