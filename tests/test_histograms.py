"""Tests of per-task histograms and residuals against a row-level reference implementation."""

import numpy as np
import pytest

from gaugecast.models.binning import Block, build_binned_blocks
from gaugecast.models.histograms import count_share, compute_residuals
from gaugecast.models.routing import build_lookup, group_rows_by_node

RARE, COMMON = (0, 0, True), (0, 0, False)
# Leaves that match few rows, no rows and many rows, respectively.
LEAF_VALUES = {
    (RARE, (1, 99, True)): 7.0,
    (RARE, (1, 99, False), COMMON): 5.0,
    (COMMON,): -3.0,
}


def random_block(num_bins, num_rows=40_003):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, num_bins, (3, num_rows)).astype(
        np.min_scalar_type(num_bins - 1)
    )
    bins[2, rng.random(num_rows) < 0.7] = 0
    return Block(
        bins, rng.integers(-1000, 1000, num_rows).astype(float), ends_share=True
    )


def path_mask(bins, path):
    return np.all(
        [
            (bins[feature] <= threshold) == is_left
            for feature, threshold, is_left in path
        ],
        axis=0,
    )


def sum_by_bin(bins, weights, num_bins):
    return [np.bincount(feature_bins, weights, num_bins) for feature_bins in bins]


@pytest.mark.parametrize("width", [255, 300])
@pytest.mark.parametrize("scale", [0, 1, 2**17 + 1, 2**26 + 1])
def test_counts_and_sums_are_exact_at_any_residual_scale(width, scale):
    block = random_block(width)
    bins = block.bins()
    block = block._replace(residuals=block.residuals * scale)
    leaf_masks = [path_mask(bins, path) for path in LEAF_VALUES]
    residuals = block.residuals - np.select(leaf_masks, list(LEAF_VALUES.values()), 2.0)
    trees = [build_lookup(LEAF_VALUES, elsewhere=2.0)]
    nodes = build_lookup(LEAF_VALUES)
    np.testing.assert_array_equal(compute_residuals(trees, block), residuals)

    counts, sums = count_share(trees, nodes, nodes, width, 1.0, iter([block]))
    leaf_predictions = np.select(leaf_masks, list(LEAF_VALUES.values()))
    weight_arrays = [*(residuals * mask for mask in leaf_masks), leaf_predictions]
    np.testing.assert_array_equal(
        sums, [sum_by_bin(bins, weights, width) for weights in weight_arrays]
    )
    np.testing.assert_array_equal(
        counts[:-1], [sum_by_bin(bins, mask, width) for mask in leaf_masks]
    )
    assert not counts[-1].any()


def test_split_below_small_node_compares_only_that_nodes_rows():
    comparison_sizes = []

    class ComparisonSpy(np.ndarray):
        def __gt__(self, threshold):
            comparison_sizes.append(self.size)
            return np.asarray(self) > threshold

    bins = random_block(255).bins()
    path = (RARE, (1, 99, True))
    ((_, row_indices),) = group_rows_by_node(
        build_lookup({path: 1})[0], bins.view(ComparisonSpy)
    )
    np.testing.assert_array_equal(row_indices, np.flatnonzero(path_mask(bins, path)))
    assert comparison_sizes == [bins.shape[1], path_mask(bins, [RARE]).sum()]


def test_file_backed_block_selects_rows_without_reading_columns(spark, tmp_path):
    df = spark.range(12_000).selectExpr("id % 7", "id % 11", "double(id)")
    (block,) = build_binned_blocks(
        df, [np.arange(10) + 0.5] * 2, 1, str(tmp_path)
    ).collect()
    row_indices = np.array([0, 5, 11_999])
    ids = block.residuals[row_indices]
    selected_bins = block._replace(source=None).bins_of(row_indices)
    np.testing.assert_array_equal(selected_bins, [ids % 7, ids % 11])
