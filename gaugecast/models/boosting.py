"""The pooled forecast model: one ensemble of gradient-boosted regression trees for all basins."""

import math
import os
import posixpath
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
)

from gaugecast.columns import DAY_KEY, FLOW, PRED, TARGET, require_columns
from gaugecast.models.binning import compute_bin_edges, build_binned_blocks
from gaugecast.models.ensembles import to_mllib_model
from gaugecast.models.growing import grow_trees
from gaugecast.models.prediction import compute_staged_errors, predict_ensemble
from gaugecast.session import get_available_cores
from gaugecast.sinks.folders import mounted_path, temporary_folder
from gaugecast.sinks.scratch import ensure_checkpoint_folder

TOP_FEATURE_COUNT = 15
BOOST_FROM_OPTIONS = ("zero", "today")
MAX_PARTITION_ROWS = 4_000_000

_VECTOR = "_features"
_LABEL = "_label"
_BASE_PREDICTION = "_start"
_DELTA = "_change"
_OUTPUT = "_output"
_SET_BASE_PREDICTION_SQL = f"SELECT *, {{}} AS {_BASE_PREDICTION} FROM __THIS__"
_ADD_BASE_PREDICTION_SQL = (
    f"SELECT *, {_BASE_PREDICTION} + {_DELTA} AS {_OUTPUT} FROM __THIS__"
)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. The loss is always squared error.

    With `boost_from="zero"` the trees predict the target directly. With `"today"` they predict its
    difference from today's discharge. No splits are then needed to learn each river's flow level,
    which improves accuracy on small rivers and lets forecasts exceed the training range.

    Rows are distributed across partitions, one per task. Training uses one core for every
    `rows_per_share` rows, up to all available cores. This affects speed, but never the model.
    """

    trees: int = 400
    learning_rate: float = 0.03
    max_depth: int = 5
    feature_fraction: float = 0.9
    min_leaf_rows: int = 5
    max_bins: int = 255
    seed: int = 42
    boost_from: str = "zero"
    rows_per_share: int = 40_000

    def __post_init__(self) -> None:
        if self.boost_from not in BOOST_FROM_OPTIONS:
            raise ValueError(
                f"The start must be one of {BOOST_FROM_OPTIONS}, not {self.boost_from!r}"
            )
        if self.rows_per_share < 1:
            raise ValueError(
                f"A share needs at least one row, not {self.rows_per_share}"
            )

    def regressor(self) -> GBTRegressor:
        """Build an MLlib estimator with these settings."""
        return GBTRegressor(
            featuresCol=_VECTOR,
            labelCol=_LABEL,
            predictionCol=_DELTA,
            lossType="squared",
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(float(self.feature_fraction)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
        )

    def share_count(self, row_count: int, cores: int) -> int:
        """Return the partition count, kept low since each task sends a histogram per tree level."""
        task_waves = math.ceil(row_count / (cores * MAX_PARTITION_ROWS))
        return min(math.ceil(row_count / self.rows_per_share), task_waves * cores)


DEFAULT_BOOSTING_SETTINGS = BoostingSettings()


class Forecaster:
    """A fitted tree ensemble and the ordered names of its input features."""

    def __init__(self, pipeline: PipelineModel) -> None:
        self._pipeline = pipeline
        self._starter, self._assembler, self._trees, _ = pipeline.stages
        self._nodes: pd.DataFrame | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
        label: str = TARGET,
        current_flow_expr: str = FLOW,
    ) -> "Forecaster":
        """Fit on all `rows`, which are keyed by basin and date.

        `current_flow_expr` is a SQL expression for today's discharge on the same scale as `label`.
        It is used only when `settings.boost_from` is `"today"`.
        """
        require_columns(rows, (*DAY_KEY, *features, label), "The training table")
        # copy() transfers the params to the JVM, where MLlib rejects out-of-range values.
        spark = rows.sparkSession
        estimator = settings.regressor().copy()
        base_expr = current_flow_expr if settings.boost_from == "today" else 0
        base_transformer = SQLTransformer(
            statement=_SET_BASE_PREDICTION_SQL.format(base_expr)
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol=_VECTOR)
        numeric_cols = {name: col(name).cast("double") for name in features}
        numeric_cols[_LABEL] = (col(label) - col(_BASE_PREDICTION)).cast("double")
        examples = base_transformer.transform(rows).withColumns(numeric_cols)
        row_count, residual_bound = _get_count_and_residual_bound(examples, features)
        edges = compute_bin_edges(examples, features, row_count, settings.max_bins)
        num_partitions = settings.share_count(row_count, get_available_cores(spark))
        with temporary_folder(spark, ensure_checkpoint_folder(spark)) as folder:
            spill_dir = mounted_path(spark, folder)
            blocks = build_binned_blocks(
                examples.select(*features, _LABEL), edges, num_partitions, spill_dir
            )
            trees = grow_trees(blocks, edges, residual_bound, estimator, spill_dir)
        gbt_model = to_mllib_model(spark, trees, len(features), estimator)
        return cls(
            PipelineModel(
                [
                    base_transformer,
                    assembler,
                    gbt_model,
                    SQLTransformer(statement=_ADD_BASE_PREDICTION_SQL),
                ]
            )
        )

    @classmethod
    def load(cls, path: str) -> "Forecaster":
        """Load a model written by `save`."""
        return cls(PipelineModel.load(os.fspath(path)))

    def save(self, path: str) -> None:
        """Save as a plain MLlib pipeline with feature names, overwriting any existing model."""
        self._pipeline.write().overwrite().save(os.fspath(path))

    @property
    def features(self) -> list[str]:
        """The input feature names, in training order."""
        return self._assembler.getInputCols()

    @property
    def starts_from_today(self) -> bool:
        """Whether the base prediction is the persistence forecast (today's discharge)."""
        return self._starter.getStatement() != _SET_BASE_PREDICTION_SQL.format(0)

    def predict(self, rows: DataFrame, output_col: str = PRED) -> DataFrame:
        """Add the unclipped prediction. Features are resolved by name, in any column order."""
        require_columns(rows, self.features, "The input of the model")
        delta = predict_ensemble(self.nodes(rows.sparkSession), self.features)
        with_base = self._starter.transform(rows)
        return with_base.select(
            "*", (col(_BASE_PREDICTION) + delta).alias(output_col)
        ).drop(_BASE_PREDICTION)

    def errors_by_tree_count(
        self, rows: DataFrame, label: str = TARGET
    ) -> dict[int, float]:
        """Compute the mean squared error on `rows` after each boosting iteration, in one pass.

        Boosting never updates earlier trees, so the first n trees equal a model fit with n trees.
        """
        nodes = self.nodes(rows.sparkSession)
        with_base = self._starter.transform(rows)
        errors = compute_staged_errors(
            nodes, with_base, self.features, col(label) - col(_BASE_PREDICTION)
        )
        nan_defaults = dict.fromkeys(range(1, self._trees.getNumTrees + 1), math.nan)
        return nan_defaults | dict(errors.collect())

    def nodes(self, spark: SparkSession) -> pd.DataFrame:
        """Return the nodes of all trees, each with its weighted prediction as `value`.

        An input row goes to the node at index `left` if its `feature` is at most `threshold`, and
        to the node at index `right` otherwise. Leaves have a negative `feature`.
        """
        if self._nodes is None:
            self._nodes = self._read_nodes(spark)
        return self._nodes.copy()

    def _read_nodes(self, spark: SparkSession) -> pd.DataFrame:
        with temporary_folder(spark, ensure_checkpoint_folder(spark)) as folder:
            self._trees.save(posixpath.join(folder, "trees"))
            saved_nodes = spark.read.parquet(posixpath.join(folder, "trees", "data"))
            weight = lit(self._trees.treeWeights)[col("treeID")]
            nodes = (
                saved_nodes.orderBy("treeID", "nodeData.id")
                .select(
                    "nodeData.id",
                    (col("nodeData.prediction") * weight).alias("value"),
                    col("nodeData.split.featureIndex").alias("feature"),
                    get("nodeData.split.leftCategoriesOrThreshold", 0).alias(
                        "threshold"
                    ),
                    col("nodeData.leftChild").alias("left"),
                    col("nodeData.rightChild").alias("right"),
                )
                .toPandas()
            )
        root_index = nodes.index - nodes.pop("id")
        children = {side: root_index + nodes[side] for side in ("left", "right")}
        return nodes.assign(is_root=nodes.index == root_index, **children)

    def split_counts(self) -> dict[str, int]:
        """Count the splits on each feature across all trees."""
        splits = Counter(
            map(int, re.findall(r"If \(feature (\d+) ", self._trees.toDebugString))
        )
        return {name: splits[i] for i, name in enumerate(self.features)}

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's normalised gain importance (its share of the error reduction)."""
        gains = self._trees.featureImportances.toArray().tolist()
        return dict(zip(self.features, gains, strict=True))

    def importances(self, spark: SparkSession, top: int | None = None) -> DataFrame:
        """Return importances for all features, or the `top` ones, ranked by split count."""
        splits = self.split_counts()
        gains = self.gain_shares()
        ranked = enumerate(rank_features_by_importance(splits)[:top], start=1)
        return spark.createDataFrame(
            [(rank, name, splits[name], gains[name]) for rank, name in ranked],
            "importance_rank int, feature string, split_count long, gain_share double",
        )


def rank_features_by_importance(importances: Mapping[str, float]) -> list[str]:
    """Sort feature names by descending importance, breaking ties by name."""
    return sorted(importances, key=lambda name: (-importances[name], name))


def _get_count_and_residual_bound(
    examples: DataFrame, features: Sequence[str]
) -> tuple[int, float]:
    """Validate `examples` and return the row count and an upper bound on any sum of residuals.

    The bound holds throughout training because no tree increases the residual sum of squares.
    """
    is_missing = coalesce(array_contains(array(*features, _LABEL), math.nan), lit(True))
    stats = examples.agg(count("*"), count_if(is_missing), F.sum(col(_LABEL) ** 2))
    row_count, incomplete_count, sum_of_squares = stats.first()
    if not row_count:
        raise ValueError("There is no row to fit a model on")
    if incomplete_count or not math.isfinite(sum_of_squares):
        raise ValueError("A model needs all features and a finite label in every row")
    return row_count, math.sqrt(row_count) * math.sqrt(sum_of_squares)
