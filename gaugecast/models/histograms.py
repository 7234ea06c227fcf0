"""Build per-partition histograms of row counts and residual sums by node, feature and bin."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

from gaugecast.models.binning import Block
from gaugecast.models.routing import Lookup, Route, apply_lookup, group_rows_by_node

# A pass selects few rows per block, so blocks are batched to amortize NumPy call overhead.
_BLOCKS_PER_BATCH = 8
# Chunk sizes that fit in the CPU cache while rows are transposed or accumulated.
_TRANSPOSE_CHUNK_ROWS = 4096
_ACCUMULATE_CHUNK_ROWS = 16_384
# Below this row count, all features are aggregated in a single call.
_SMALL_BATCH_ROWS = 1500

# A group of related arrays, such as the counts and sums from one pass.
Arrays = Sequence[np.ndarray]


def count_share(
    trees: Sequence[Lookup],
    nodes: Lookup,
    owed: Lookup | None,
    width: int,
    grid: float,
    blocks: Iterator[Block],
) -> Arrays:
    """Compute row counts and residual sums after applying `trees`, with axes (node, feature, bin).

    Sums of the pending corrections in `owed` are appended as an extra node with zero row counts.
    All values are multiples of `grid`.
    """
    histograms, node_count = None, len(nodes[1]) - 1
    while batch := [block.opened() for block in islice(blocks, _BLOCKS_PER_BATCH)]:
        bins, residuals, node_slices = _gather_node_rows(nodes[0], batch)
        if histograms is None:
            histograms = np.zeros((2, node_count + bool(owed), len(bins), width))
        for tree in trees:
            residuals -= apply_lookup(tree, bins)
        for node_index, node_slice in node_slices.items():
            _accumulate_histogram(
                histograms[:, node_index - 1],
                bins[:, node_slice],
                residuals[node_slice],
                grid,
            )
        if owed:
            bins, corrections, node_slices = _gather_node_rows(owed[0], batch)
            for node_index, node_slice in node_slices.items():
                corrections[node_slice] = owed[1][node_index]
            histograms[1, -1] += _bin_sums(bins, corrections, width)
    counts, sums = histograms
    return counts.astype(np.min_scalar_type(int(counts.max()))), sums


def compute_residuals(trees: Sequence[Lookup], block: Block) -> np.ndarray:
    """Return a block's residuals after subtracting the predictions of `trees`."""
    bins = block.bins()
    residuals = np.asarray(block.residuals) - sum(values[0] for _, values in trees)
    for route, values in trees:
        for node_index, row_indices in group_rows_by_node(route, bins):
            np.subtract.at(residuals, row_indices, values[node_index] - values[0])
    return residuals


def _gather_node_rows(
    route: Route, batch: Sequence[Block]
) -> tuple[np.ndarray, np.ndarray, dict[int, slice]]:
    """Return the bins and residuals of rows that `route` assigns to a node, and each node's slice."""
    rows_by_node, row_count = defaultdict(list), 0
    for block in batch:
        for node_index, row_indices in group_rows_by_node(route, block.bins()):
            rows_by_node[node_index].append((block, row_indices))
            row_count += len(row_indices)
    first_bins = batch[0].bins()
    bins = np.empty((len(first_bins), row_count), first_bins.dtype)
    residuals = np.empty(row_count)
    node_slices, end = {}, 0
    for node_index, block_rows in rows_by_node.items():
        start = end
        for block, row_indices in block_rows:
            residuals[end : end + len(row_indices)] = block.residuals.take(row_indices)
            for offset in range(0, len(row_indices), _TRANSPOSE_CHUNK_ROWS):
                chunk_bins = block.bins_of(
                    row_indices[offset : offset + _TRANSPOSE_CHUNK_ROWS]
                )
                bins[:, end : end + chunk_bins.shape[1]] = chunk_bins
                end += chunk_bins.shape[1]
        node_slices[node_index] = slice(start, end)
    return bins, residuals, node_slices


def _accumulate_histogram(
    histogram: np.ndarray, bins: np.ndarray, values: np.ndarray, grid: float
) -> None:
    """Add rows in place to `histogram`, which has axes (count or sum, feature, bin)."""
    for start in range(0, len(values), _ACCUMULATE_CHUNK_ROWS):
        chunk = slice(start, start + _ACCUMULATE_CHUNK_ROWS)
        counts, sums = _bin_counts_and_sums(
            bins[:, chunk], values[chunk], histogram.shape[2], grid
        )
        histogram[0] += counts
        histogram[1] += sums


def _bin_counts_and_sums(
    bins: np.ndarray, values: np.ndarray, width: int, grid: float
) -> Arrays:
    """Compute counts and sums in one aggregation by offsetting each value by more than any sum.

    Offset values are positive, so a total is exact unless it is too large to represent at `grid`
    precision. A single inexact bin is derived from the feature's other bins. If there are several,
    the feature's sums are recomputed.
    """
    offset = math.ldexp(1, math.frexp(3 * np.abs(values).sum() + grid)[1])
    totals = _bin_sums(bins, values + offset, width)
    counts = np.rint(totals / offset)
    is_inexact = totals >= 2**53 * grid
    sums = np.where(is_inexact, 0, totals - counts * offset)
    sums += is_inexact * (values.sum() - sums.sum(axis=1, keepdims=True))
    for feature in np.flatnonzero(is_inexact.sum(axis=1) > 1):
        sums[feature] = np.bincount(bins[feature], values, width)
    return counts, sums


def _bin_sums(bins: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Sum the per-row `values` by feature and bin."""
    if len(values) >= _SMALL_BATCH_ROWS:
        return np.array(
            [np.bincount(feature_bins, values, width) for feature_bins in bins]
        )
    flat_indices = bins + width * np.arange(len(bins))[:, None]
    sums = np.bincount(
        flat_indices.ravel(), np.tile(values, len(bins)), len(bins) * width
    )
    return sums.reshape(-1, width)
