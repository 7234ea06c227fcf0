"""Train gradient-boosted regression trees level by level from histograms aggregated by Spark.

Binned rows stay on the executors. Each level takes one pass, and only the aggregates per node,
feature and bin are collected. Only the smaller of two siblings is aggregated; the larger is derived
by histogram subtraction from the parent (Ke et al. 2017). Similarly, each root histogram is derived
from the previous root, that tree's row counts, and the smaller children of its last splits. The pass
over those children also prefetches the histogram for the new root's most likely split, which saves
a pass if that split is chosen.

Labels and leaf values are quantized to a grid on which all their sums are exact. The trees are
therefore deterministic regardless of row order, partitioning or cluster size.
"""

import gc
import math
import pickle
import socket
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import chain
from tempfile import TemporaryDirectory

import numpy as np
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.regression import GBTRegressor

from gaugecast.models.binning import Block, spill_if_large
from gaugecast.models.histograms import Arrays, count_share, compute_residuals
from gaugecast.models.routing import Lookup, Path, build_lookup

# New trees are sent with each task until this many accumulate, then applied to the cached residuals.
_TREES_PER_CACHE = 8
_TREES_PER_CHECKPOINT = 8 * _TREES_PER_CACHE
# Above this many partitions, histograms are merged on the executors before being collected.
_MAX_FAN_IN = 64
# TCP delayed ACK covers segments in pairs, so an odd number of full ones stalls a worker for 40 ms.
_SEGMENT_BYTES = 2**16
# Local property that passes the histogram request to tasks, avoiding a new RDD for each pass.
_HISTOGRAM_REQUEST_KEY = "gaugecast.histograms"

# A tree's contribution to the prediction, keyed by leaf path.
Leaves = dict[Path, float]


@dataclass
class Node:
    """A tree node with its row count (`rows`), fitted value (`mean`) and optional split."""

    rows: int
    mean: float
    feature: int = -1
    threshold: float = math.nan
    gain: float = -1.0
    children: tuple["Node", ...] = ()


def grow_trees(
    blocks: RDD,
    edges: Sequence[np.ndarray],
    sum_bound: float,
    estimator: GBTRegressor,
    folder: str | None = None,
) -> list[tuple[Node, float]]:
    """Train trees with the MLlib `estimator`'s parameters and rules, returning (root, weight) pairs.

    The first tree fits the labels at full weight. Each later tree fits the gradient of the squared
    error, which is twice the residual. No sum of residuals may exceed `sum_bound` in magnitude.

    If `folder` is given, it must be mounted on all executors. Residuals are spilled there so that
    each pass reads them only for the rows it aggregates.
    """
    grid = math.ulp(4 * sum_bound)
    width = max(map(len, edges)) + 1
    residuals = _ResidualCache(
        blocks.map(partial(_quantize_residuals, grid)), width, grid, folder
    )
    feature_fraction = float(estimator.getFeatureSubsetStrategy())
    trees = []
    subsets = sample_feature_subsets(len(edges), feature_fraction, estimator.getSeed())
    try:
        for iteration in range(estimator.getMaxIter()):
            gradient_scale, weight = (
                (2.0, estimator.getStepSize()) if iteration else (1.0, 1.0)
            )
            root_features = next(subsets)
            if iteration and estimator.getMaxDepth() > 1:
                residuals.foresee_split(
                    root_features, estimator.getMinInstancesPerNode()
                )
            nodes, counts = _grow_tree(
                residuals,
                edges,
                gradient_scale,
                estimator,
                chain([root_features], subsets),
            )
            leaf_values = {
                path: node.mean * weight
                for path, node in nodes.items()
                if not node.children
            }
            quantized_leaves = {
                path: round(value / grid) * grid for path, value in leaf_values.items()
            }
            residuals.subtract(quantized_leaves, nodes, counts)
            trees.append((nodes[()], weight))
    finally:
        residuals.release()
    return trees


def sample_feature_subsets(
    feature_count: int, fraction: float, seed: int
) -> Iterator[np.ndarray]:
    """Yield the candidate split features for each successive node.

    Features are excluded in shuffled round-robin order. Independent sampling could exclude the
    only informative feature from several of a tree's first nodes.
    """
    rng = np.random.default_rng(seed % 2**64)
    excluded_count = feature_count - math.ceil(fraction * feature_count)
    while True:
        order = rng.permutation(feature_count)
        for i in range(feature_count // max(excluded_count, 1)):
            yield np.delete(
                np.arange(feature_count),
                order[i * excluded_count : (i + 1) * excluded_count],
            )


class _ResidualCache:
    """Cached blocks holding the residuals of the trees trained so far."""

    def __init__(
        self, blocks: RDD, width: int, grid: float, folder: str | None
    ) -> None:
        self._width = width
        self._grid = grid
        self._folder = folder
        self._share_count = blocks.getNumPartitions()
        self._tree_count = self._checkpointed = 0
        self._pending: list[Lookup] = []
        self._cached: list[RDD] = []
        self._files: dict[int, TemporaryDirectory] = {}
        self._root: np.ndarray | None = None
        # The latest tree's pending root histogram corrections, by leaf, and their estimated sums.
        self._owed: Leaves = {}
        self._owed_estimate: np.ndarray | float = 0.0
        self._foreseen: list[Path] = []
        self._counted: dict[Path, np.ndarray] = {}
        self._keep(blocks)

    def foresee_split(self, features: np.ndarray, min_rows: int) -> None:
        """Predict the next root split so `next_root` can prefetch its smaller child's histogram."""
        counts, sums = self._root
        split = _find_best_split(
            np.stack([counts, sums - self._owed_estimate]), features, min_rows
        )
        if split:
            feature, last_bin, _ = split
            is_left = 2 * counts[feature, : last_bin + 1].sum() <= counts[feature].sum()
            self._foreseen = [((feature, last_bin, bool(is_left)),)]

    def next_root(self) -> np.ndarray:
        """Return the root histogram over all rows. Must be called once before each tree."""
        if self._root is None:
            self._root = self.histograms([()])[0]
        else:
            *prefetched, correction = self._count(
                self._foreseen, build_lookup(self._owed)
            )
            self._counted = dict(zip(self._foreseen, prefetched, strict=True))
            self._root, self._owed = self._root - correction, {}
        return self._root

    def histograms(self, paths: Sequence[Path]) -> Arrays:
        """Return row counts and residual sums, with axes (node, count or sum, feature, bin)."""
        if all(path in self._counted for path in paths):
            return [self._counted[path] for path in paths]
        return self._count(paths)

    def subtract(
        self, leaves: Leaves, nodes: dict[Path, Node], counts: dict[Path, np.ndarray]
    ) -> None:
        """Subtract a new tree's predictions from the residuals.

        The deepest leaves have no `counts` by feature and bin. For each such pair, the larger
        leaf's value is subtracted from the root histogram for all of the parent's rows. The
        difference for the smaller leaf's rows is recorded as a pending correction.
        """
        applied_values, self._owed_estimate = {}, 0.0
        for path in sorted(leaves, key=lambda path: -nodes[path].rows):
            counted_path = path if path in counts else path[:-1]
            if correction := leaves[path] - applied_values.setdefault(
                counted_path, leaves[path]
            ):
                self._owed[path] = correction
                self._owed_estimate += correction * _estimate_child_counts(
                    counts[counted_path], *path[-1]
                )
        # Integer grid units keep this exact even when a product exceeds any sum of residuals.
        residual_units = (self._root[1] / self._grid).astype(np.int64)
        for path, value in applied_values.items():
            residual_units -= counts[path].astype(np.int64) * round(value / self._grid)
        self._root = np.stack([self._root[0], residual_units * self._grid])
        self._foreseen, self._counted = [], {}
        largest_leaf = max(leaves, key=lambda path: nodes[path].rows)
        other_leaves = {
            path: value for path, value in leaves.items() if path != largest_leaf
        }
        self._pending = [
            *self._pending,
            build_lookup(other_leaves, elsewhere=leaves[largest_leaf]),
        ]
        self._tree_count += 1
        if len(self._pending) == _TREES_PER_CACHE:
            self._keep(self._cached[-1])

    def release(self) -> None:
        """Unpersist the cached RDDs and delete the residual spill files."""
        for blocks in self._cached:
            blocks.unpersist()
        for spill_dir in self._files.values():
            spill_dir.cleanup()

    def _count(
        self, paths: Sequence[Path], corrections: Lookup | None = None
    ) -> np.ndarray:
        node_lookup = build_lookup(dict.fromkeys(paths, 0))
        request = pickle.dumps(
            (self._pending, node_lookup, corrections, self._width, self._grid)
        )
        partials = self._shares
        use_tree_reduce = self._share_count > _MAX_FAN_IN
        partials.context.setLocalProperty(
            _HISTOGRAM_REQUEST_KEY, b64encode(request).decode()
        )
        try:
            totals, _ = (
                partials.treeReduce(_merge_histograms)
                if use_tree_reduce
                else reduce(_merge_histograms, partials.collect())
            )
        finally:
            partials.context.setLocalProperty(_HISTOGRAM_REQUEST_KEY, None)
        self._drop_superseded()
        return np.stack(totals, 1)

    def _keep(self, blocks: RDD) -> None:
        folder = None
        if self._folder is not None:
            spill_dir = TemporaryDirectory(dir=self._folder, ignore_cleanup_errors=True)
            self._files[self._tree_count], folder = spill_dir, spill_dir.name
        blocks, self._pending = (
            blocks.mapPartitions(partial(_update_residuals, self._pending, folder)),
            [],
        )
        # A serialized storage level would decompress the blocks again on every pass.
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._shares = blocks.mapPartitions(_compute_requested_histograms)
        if self._tree_count % _TREES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
            self._checkpointed = self._tree_count

    def _drop_superseded(self) -> None:
        """Drop stale caches and spill files, keeping the last checkpoint's to recompute lost blocks."""
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        for tree_count in list(self._files)[:-1]:
            if tree_count != self._checkpointed:
                self._files.pop(tree_count).cleanup()


def _grow_tree(
    residuals: _ResidualCache,
    edges: Sequence[np.ndarray],
    gradient_scale: float,
    estimator: GBTRegressor,
    subsets: Iterator[np.ndarray],
) -> tuple[dict[Path, Node], dict[Path, np.ndarray]]:
    """Grow a tree, returning its nodes and, for all but the deepest, row counts by feature and bin."""
    max_depth = estimator.getMaxDepth()
    min_rows = estimator.getMinInstancesPerNode()

    def build_node(bin_stats: np.ndarray) -> Node:
        row_count, residual_sum = bin_stats.sum(axis=1).tolist()
        return Node(int(row_count), gradient_scale * residual_sum / row_count)

    level = {(): residuals.next_root()}
    nodes = {(): build_node(level[()][:, 0])}
    counts = {(): level[()][0]}
    for depth in range(1, max_depth + 1):
        siblings = {}
        for path, histogram in level.items():
            split = _find_best_split(histogram, next(subsets), min_rows)
            if not split:
                continue
            node, (feature, last_bin, gain) = nodes[path], split
            node.feature, node.gain = feature, gradient_scale**2 * gain
            node.threshold = float(edges[feature][last_bin])
            child_paths = [
                (*path, (feature, last_bin, is_left)) for is_left in (True, False)
            ]
            child_stats = (
                histogram[:, feature, : last_bin + 1],
                histogram[:, feature, last_bin + 1 :],
            )
            node.children = tuple(map(build_node, child_stats))
            nodes.update(zip(child_paths, node.children, strict=True))
            smaller, larger = sorted(
                child_paths, key=lambda child_path: nodes[child_path].rows
            )
            siblings[smaller] = larger
        if depth == max_depth or not siblings:
            break
        aggregated = dict(
            zip(siblings, residuals.histograms(list(siblings)), strict=True)
        )
        level = aggregated | {
            siblings[path]: level[path[:-1]] - aggregated[path] for path in aggregated
        }
        counts |= {path: histogram[0] for path, histogram in level.items()}
    return nodes, counts


def _estimate_child_counts(
    parent_counts: np.ndarray, feature: int, last_bin: int, is_left: bool
) -> np.ndarray:
    """Estimate a child's row counts, assuming the other features are independent of the split."""
    split_counts = parent_counts[feature] * (
        (np.arange(parent_counts.shape[1]) <= last_bin) == is_left
    )
    counts = parent_counts * (split_counts.sum() / parent_counts[feature].sum())
    counts[feature] = split_counts
    return counts


def _find_best_split(
    histogram: np.ndarray, features: np.ndarray, min_rows: int
) -> tuple[int, int, float] | None:
    """Return the best split as (feature, last left bin, gain), or None if no gain is positive."""
    gains = _compute_split_gains(histogram.take(features, 1), min_rows)
    subset_index, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    gain = float(gains[subset_index, last_bin])
    return None if gain <= 0 else (int(features[subset_index]), last_bin, gain)


def _compute_split_gains(histogram: np.ndarray, min_rows: int) -> np.ndarray:
    """Compute the variance reduction of a split after each bin, or 0 if a child is too small."""
    left_rows, left_sum = histogram.cumsum(axis=2)
    total_rows = left_rows[0, -1]
    total_sum = left_sum[0, -1]
    right_rows = total_rows - left_rows
    mean_diff = left_sum / np.maximum(left_rows, 1) - (
        total_sum - left_sum
    ) / np.maximum(right_rows, 1)
    is_valid = np.minimum(left_rows, right_rows) >= min_rows
    return np.where(is_valid, left_rows * right_rows / total_rows**2 * mean_diff**2, 0)


def _compute_requested_histograms(
    blocks: Iterable[Block],
) -> Iterator[tuple[Arrays, bytes]]:
    request = pickle.loads(
        b64decode(TaskContext.get().getLocalProperty(_HISTOGRAM_REQUEST_KEY))
    )
    return _aggregate_partition(partial(count_share, *request), blocks)


def _aggregate_partition(
    aggregate: Callable[[Iterator[Block]], Arrays], blocks: Iterable[Block]
) -> Iterator[tuple[Arrays, bytes]]:
    """Aggregate a non-empty partition, padding the result to an even number of full TCP segments."""
    _disable_tcp_delays()
    blocks = iter(blocks)
    for first_block in blocks:
        totals = aggregate(_iter_partition_blocks(first_block, blocks))
        segment_count, remainder = divmod(
            sum(total.nbytes for total in totals), _SEGMENT_BYTES
        )
        yield totals, bytes(_SEGMENT_BYTES - remainder if segment_count % 2 else 0)


def _iter_partition_blocks(
    block: Block, remaining_blocks: Iterator[Block]
) -> Iterator[Block]:
    """Yield a partition's blocks without waiting for end of input, which would dominate short tasks."""
    yield block
    while not block.ends_share:
        yield (block := next(remaining_blocks))


def _disable_tcp_delays() -> None:
    """Disable Nagle's algorithm and delayed ACKs to avoid 40 ms stalls on task input and output."""
    if TaskContext.get() is None:
        return
    for connection in _prepare_worker():
        for option in ("TCP_NODELAY", "TCP_QUICKACK"):
            # Not every platform supports both options, and the connection may already be closed.
            with suppress(AttributeError, OSError):
                connection.setsockopt(socket.IPPROTO_TCP, getattr(socket, option), 1)


@cache
def _prepare_worker() -> list[socket.socket]:
    """Return the worker's same-host sockets, including the connection to its executor.

    Also freezes existing objects so that garbage collection after each task skips loaded modules.
    """
    gc.collect()
    connections = []
    for obj in gc.get_objects():
        if type(obj) is socket.socket:
            with suppress(OSError):
                if obj.getpeername()[:1] == obj.getsockname()[:1]:
                    connections.append(obj)
    gc.freeze()
    return connections


def _merge_histograms(
    one: tuple[Arrays, bytes], other: tuple[Arrays, bytes]
) -> tuple[Arrays, bytes]:
    pairs = zip(one[0], other[0], strict=True)
    return [np.add(*pair, dtype=np.result_type(*pair, np.int64)) for pair in pairs], b""


def _update_residuals(
    trees: Sequence[Lookup], folder: str | None, blocks: Iterable[Block]
) -> Iterator[Block]:
    _disable_tcp_delays()
    for block in blocks:
        yield block._replace(
            residuals=spill_if_large(compute_residuals(trees, block), folder)
        )


def _quantize_residuals(grid: float, block: Block) -> Block:
    return block._replace(residuals=np.round(block.residuals / grid) * grid)
