"""Feature attribution of each forecast to discharge, precipitation, temperature and season."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pandas_udf, struct

from gaugecast.columns import PRED
from gaugecast.models.boosting import Forecaster
from gaugecast.models.prediction import predict_leaf_indices

BASE = "base_cfs"

# A feature belongs to the first group whose keyword is a substring of its name.
EFFECT_GROUPS = {
    "flow_effect": "streamflow",
    "precip_effect": "precip",
    "temp_effect": "air_temp",
    "season_effect": "",
}


def explain(model: Forecaster, df: DataFrame) -> DataFrame:
    """Add `pred`, the mean training prediction as `base_cfs`, and one signed effect per group.

    Each tree node stores the mean of the training rows that reached it. Along a row's decision
    path, each change in that mean is attributed to the group of the split feature. The effects
    therefore sum to `pred` minus the base value, and a group that the trees never use gets 0.
    """
    if model.starts_from_today:
        raise ValueError(
            "Only a model that predicts the target itself can be explained"
        )
    nodes = model.nodes(df.sparkSession)
    groups = np.array([_get_effect_group_index(name) for name in model.features])
    contributions = compute_path_contributions(nodes, groups)

    @pandas_udf(", ".join(f"{name} double" for name in EFFECT_GROUPS))
    def compute_effects(features: pd.DataFrame) -> pd.DataFrame:
        effects = sum_leaf_contributions(nodes, contributions, features.to_numpy(float))
        return pd.DataFrame(effects, columns=list(EFFECT_GROUPS))

    with_effects = model.predict(df).withColumn(
        "_effects", compute_effects(struct(*model.features))
    )
    base_value = lit(float(nodes["value"][nodes["is_root"]].sum())).alias(BASE)
    return with_effects.select(*df.columns, PRED, base_value, "_effects.*")


def compute_path_contributions(nodes: pd.DataFrame, groups: np.ndarray) -> np.ndarray:
    """Compute each group's cumulative contribution along the path from the root to each node."""
    value, feature, left, right = (
        nodes[name].to_numpy() for name in ("value", "feature", "left", "right")
    )
    contributions = np.zeros((len(nodes), len(EFFECT_GROUPS)))
    for parent in np.flatnonzero(feature >= 0):
        for child in (left[parent], right[parent]):
            contributions[child] = contributions[parent]
            contributions[child, groups[feature[parent]]] += (
                value[child] - value[parent]
            )
    return contributions


def sum_leaf_contributions(
    nodes: pd.DataFrame, contributions: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """For each row of `inputs`, sum the `contributions` of its leaves across all trees."""
    total = np.zeros((len(inputs), contributions.shape[1]))
    for tree, leaves in predict_leaf_indices(nodes, inputs):
        total += contributions[tree].take(leaves, axis=0)
    return total


def _get_effect_group_index(feature: str) -> int:
    return next(
        i for i, keyword in enumerate(EFFECT_GROUPS.values()) if keyword in feature
    )
