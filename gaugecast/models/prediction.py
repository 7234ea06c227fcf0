"""Vectorized batch inference for fitted trees, which is much faster than scoring row by row.

The `nodes` arguments come from `Forecaster.nodes`.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, struct


def predict_ensemble(nodes: pd.DataFrame, feature_cols: Sequence[str]) -> Column:
    """Return the ensemble prediction as a column. A missing feature value fails the job."""

    @pandas_udf("double")
    def predict_batch(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            sum(_iter_tree_predictions(nodes, batch), np.zeros(len(batch)))
        )

    return predict_batch(struct(*_cast_features_to_double(feature_cols)))


def compute_staged_errors(
    nodes: pd.DataFrame, df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    """Compute the mean `squared_error` on `df` of the first `tree_count` trees, for every stage."""

    def compute_batch_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = _require_complete_features(batch.pop("label"))
            staged_predictions = accumulate(_iter_tree_predictions(nodes, batch))
            squared_errors = [
                np.square(labels - predictions).sum()
                for predictions in staged_predictions
            ]
            tree_counts = np.arange(1, len(squared_errors) + 1)
            yield pd.DataFrame(
                {"tree_count": tree_counts, "squares": squared_errors, "n": len(batch)}
            )

    labeled_df = df.select(
        *_cast_features_to_double(feature_cols), label.cast("double").alias("label")
    )
    errors_df = labeled_df.mapInPandas(
        compute_batch_errors, "tree_count long, squares double, n long"
    )
    return errors_df.groupBy("tree_count").agg(
        (F.sum("squares") / F.sum("n")).alias("squared_error")
    )


def predict_leaf_indices(
    nodes: pd.DataFrame, inputs: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tree's slice of `nodes` and each input row's leaf index within that slice.

    Each split is evaluated on a whole column, which is cheaper than traversing the tree per row.
    """
    feature, threshold, left, right = (
        nodes[name].tolist() for name in ("feature", "threshold", "left", "right")
    )
    columns = np.ascontiguousarray(inputs.T)
    for root, end in pairwise([*np.flatnonzero(nodes["is_root"]), len(nodes)]):
        # Nodes are stored in preorder: parent, left subtree, then right subtree.
        leaf_indices = dict(
            enumerate(np.arange(end - root, dtype=np.min_scalar_type(end - root)), root)
        )
        for node_index in reversed(range(root, end)):
            if feature[node_index] >= 0:
                left_leaf = leaf_indices.pop(left[node_index])
                right_leaf = leaf_indices.pop(right[node_index])
                goes_left = (
                    columns[feature[node_index]] <= threshold[node_index]
                ).view(np.uint8)
                leaf_indices[node_index] = right_leaf - goes_left * (
                    right_leaf - left_leaf
                )
        yield slice(root, end), leaf_indices[root]


def _iter_tree_predictions(
    nodes: pd.DataFrame, batch: pd.DataFrame
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the predictions for `batch`."""
    values = nodes["value"].to_numpy()
    return (
        values[tree_slice].take(leaves)
        for tree_slice, leaves in predict_leaf_indices(
            nodes, _require_complete_features(batch)
        )
    )


def _require_complete_features(batch: pd.DataFrame | pd.Series) -> np.ndarray:
    values = batch.to_numpy(float)
    if np.isnan(values).any():
        raise ValueError("A model takes no row with a missing value")
    return values


def _cast_features_to_double(feature_cols: Sequence[str]) -> list[Column]:
    return [
        col(name).cast("double").alias(f"feature_{i}")
        for i, name in enumerate(feature_cols)
    ]
