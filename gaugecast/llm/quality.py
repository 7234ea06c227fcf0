"""A document quality classifier, co-trained on two views (Blum and Mitchell, 1998)."""

from dataclasses import dataclass
from functools import reduce
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, exp, lit, when, xxhash64

from gaugecast.llm.quality_views import VIEWS, extract_feature_views
from gaugecast.sinks.scratch import materialize, scratch_tables

# Lower bound on the standard deviation used to scale near-constant features.
_MIN_FEATURE_SCALE = 0.05
_NEWTON_STEPS = 50
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    The classifiers are fitted on a seeded sample of at most `max_labelled` labelled rows, a quarter
    of which is held out for calibration. In each of `rounds` rounds, each view scores all
    unlabelled rows and gives the other view `labels_per_round` more pseudo-labels. These are its
    most confident predictions with a probability of at least `confidence`, selected in proportion
    to the class frequencies.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    labels_per_round: int = 1_000
    confidence: float = 0.98
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0.5 < self.confidence < 1:
            raise ValueError(
                f"The confidence must lie between 0.5 and 1, not {self.confidence}"
            )


class LogisticModel(NamedTuple):
    """A linear model of the log odds that a document is high quality."""

    weights: np.ndarray
    bias: float

    def of(self, features: Column) -> Column:
        """Return the log odds for a feature array column."""
        terms = (
            features[index] * float(weight) for index, weight in enumerate(self.weights)
        )
        return sum(terms, lit(float(self.bias)))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    training: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality` 0 or 1) and score every row of `docs`.

    Two logistic classifiers, one on text content and one on page metadata, are co-trained on the
    unlabelled rows and calibrated on held-out labels. A final logistic layer stacks their
    calibrated log odds, so information shared by both views is not counted twice. Texts are read
    once and never shuffled.

    Returns one row per input row: `doc_id`, the probabilities `content_score`, `metadata_score` and
    `quality_score`, and `keep`, which is true at or above `threshold`. A text that is null or has
    no words scores 0. Null metadata is treated as a regular value. Labels that are null, not 0 or
    1, or conflicting are ignored, and rows without an id are unlabelled. Training requires labels
    for both classes; otherwise every text scores the smoothed positive rate, which is 0.5 when
    there are no labels.
    """
    resolved_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            when(F.min("quality") == F.max("quality"), F.min("quality")).alias("label")
        )
    )
    with scratch_tables(docs.sparkSession) as store:
        rows = store(
            extract_feature_views(docs).join(resolved_labels, "doc_id", "left")
        )
        log_odds = _co_train(rows.where("has_words"), training)
        scores = {
            f"{name}_score": when(col("has_words"), 1 / (1 + exp(-value))).otherwise(
                0.0
            )
            for name, value in log_odds.items()
        }
        scored = materialize(rows.withColumns(scores).select("doc_id", *scores))
    return scored.withColumn("keep", col("quality_score") >= threshold)


def _co_train(rows: DataFrame, training: CoTrainingSettings) -> dict[str, Column]:
    """Co-train the classifiers and return each view's log odds, plus the combined `quality`."""
    rows = rows.withColumn("draw", xxhash64(lit(training.seed), "doc_id", "content"))
    labelled = _collect_to_pandas(
        rows.dropna(subset="label").orderBy("draw").limit(training.max_labelled)
    )
    positive_rate = (labelled["label"].sum() + 1) / (len(labelled) + 2)
    if labelled["label"].nunique() < 2:
        return dict.fromkeys([*VIEWS, "quality"], lit(_logit(positive_rate)))

    is_held_out = (
        labelled.groupby("label").cumcount() % _CALIBRATION_STRIDE
        == _CALIBRATION_STRIDE - 1
    )
    train_set = labelled[~is_held_out]
    held_out = labelled[is_held_out]
    models = {view: _fit_view(view, train_set, held_out) for view in VIEWS}
    for round_number in range(1, training.rounds + 1):
        target_count = round_number * training.labels_per_round
        quotas = {
            1: round(target_count * positive_rate),
            0: round(target_count * (1 - positive_rate)),
        }
        pseudo_labels = _select_pseudo_labels(
            rows.where("label is null"), models, quotas, training.confidence
        )
        if pseudo_labels.empty:
            break
        for view in VIEWS:
            other_view_labels = pseudo_labels[pseudo_labels["teacher"] != view]
            models[view] = _fit_view(
                view, pd.concat([train_set, other_view_labels]), held_out
            )

    log_odds = {view: models[view].of(col(view)) for view in VIEWS}
    held_out_log_odds = np.column_stack(
        [_predict_log_odds(models[view], held_out[view]) for view in VIEWS]
    )
    equal_weight_prior = LogisticModel(np.full(len(VIEWS), 1 / len(VIEWS)), 0.0)
    stacked_model = _fit_logistic(
        held_out_log_odds, held_out["label"], equal_weight_prior
    )
    return {**log_odds, "quality": stacked_model.of(array(*log_odds.values()))}


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LogisticModel],
    quotas: dict[int, int],
    confidence: float,
) -> pd.DataFrame:
    """Return the most confident predictions for each view and class as pseudo-labelled rows."""
    selections = []
    for view, model in models.items():
        log_odds = model.of(col(view))
        for label, quota in quotas.items():
            selections.append(
                unlabelled.withColumn("certainty", log_odds if label else -log_odds)
                .where(col("certainty") >= _logit(confidence))
                .orderBy(desc("certainty"), "draw")
                .limit(quota)
                .withColumns({"label": lit(label), "teacher": lit(view)})
            )
    return _collect_to_pandas(reduce(DataFrame.union, selections))


def _collect_to_pandas(bounded_df: DataFrame) -> pd.DataFrame:
    return bounded_df.toArrow().to_pandas().sort_values("draw", kind="stable")


def _fit_view(view: str, taught: pd.DataFrame, held_out: pd.DataFrame) -> LogisticModel:
    """Fit one view's classifier, and calibrate it on the held-out rows by Platt scaling."""
    features = np.stack(taught[view]).astype(float)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    zero_prior = LogisticModel(np.zeros(len(mean)), 0.0)
    weights, bias = _fit_logistic((features - mean) / std, taught["label"], zero_prior)
    raw_model = LogisticModel(weights / std, bias - weights @ (mean / std))
    identity_prior = LogisticModel(np.ones(1), 0.0)
    scale, shift = _fit_logistic(
        _predict_log_odds(raw_model, held_out[view])[:, None],
        held_out["label"],
        identity_prior,
    )
    return LogisticModel(
        raw_model.weights * scale[0], raw_model.bias * scale[0] + shift
    )


def _fit_logistic(
    features: np.ndarray, labels: pd.Series, prior: LogisticModel
) -> LogisticModel:
    """Fit logistic regression by damped Newton steps, with a unit Gaussian prior around `prior`."""
    design = np.column_stack([features, np.ones(len(features))])
    targets = labels.to_numpy(float)
    prior_mean = np.append(*prior)

    def loss(params: np.ndarray) -> float:
        log_odds = design @ params
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + (
            (params - prior_mean) ** 2
        ).sum() / 2

    params = prior_mean
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ params / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(params))
        step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + params - prior_mean
        )
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
        if np.abs(step).max() < 1e-6:
            break
    return LogisticModel(params[:-1], params[-1])


def _predict_log_odds(model: LogisticModel, features: pd.Series) -> np.ndarray:
    matrix = np.array(features.tolist(), float).reshape(
        len(features), len(model.weights)
    )
    return matrix @ model.weights + model.bias


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))
