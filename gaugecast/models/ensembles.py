"""Convert trained trees to an MLlib model, for JVM-only inference and standard persistence."""

import json
import math
import posixpath
import time
from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrameWriter, SparkSession

from gaugecast.models.growing import Node
from gaugecast.sinks.folders import temporary_folder
from gaugecast.sinks.scratch import ensure_checkpoint_folder

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[tuple[Node, float]],
    feature_count: int,
    estimator: GBTRegressor,
) -> GBTRegressionModel:
    """Build an MLlib model by writing weighted trees in its saved-model format and loading them.

    Node impurity (variance) is stored as NaN, since predictions and importances do not use it.
    """

    def build_metadata(class_name: str, params: dict, **size_fields: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | size_fields)

    def create_writer(rows: list[tuple], schema: str) -> DataFrameWriter:
        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    size_fields = {"numFeatures": feature_count, "numTrees": len(trees)}
    model_metadata = build_metadata("GBTRegressionModel", params, **size_fields)
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": estimator.getMaxDepth()}
    )
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, (_, weight) in enumerate(trees)
    ]
    node_rows = [
        (tree_id, row)
        for tree_id, (root, _) in enumerate(trees)
        for row in _flatten_tree(root, 0)
    ]
    with temporary_folder(spark, ensure_checkpoint_folder(spark)) as model_dir:
        create_writer([(model_metadata,)], "value string").text(
            posixpath.join(model_dir, "metadata")
        )
        create_writer(tree_rows, _TREE_SCHEMA).parquet(
            posixpath.join(model_dir, "treesMetadata")
        )
        create_writer(node_rows, _NODE_SCHEMA).parquet(
            posixpath.join(model_dir, "data")
        )
        return GBTRegressionModel.load(model_dir)


def _flatten_tree(node: Node, node_id: int) -> list[tuple]:
    """Flatten a subtree into MLlib node rows, assigning IDs in preorder from `node_id`."""
    impurity_stats = [float(node.rows), node.rows * node.mean, math.nan]
    node_fields = (node_id, node.mean, math.nan, impurity_stats, node.rows, node.gain)
    if not node.children:
        return [(*node_fields, -1, -1, (-1, [], -1))]
    left = _flatten_tree(node.children[0], node_id + 1)
    right = _flatten_tree(node.children[1], node_id + 1 + len(left))
    return [
        (*node_fields, left[0][0], right[0][0], (node.feature, [node.threshold], -1)),
        *left,
        *right,
    ]
