"""Bootstrap confidence intervals for pooled NSE.

Whole basins are sampled with replacement. Basins are partitioned into fixed-size chunks that each
compute partial aggregates for every resample, so no task needs to hold all basins of a model.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, percentile

from gaugecast.columns import BASIN, MODEL
from gaugecast.operators.pooling import (
    compute_basin_stats,
    pooled_stats_aggregates,
    explained_variance_ratio,
)
from gaugecast.operators.ranking import with_row_number

DEFAULT_RESAMPLES = 1000
INTERVAL_QUANTILES = (0.05, 0.95)

_CHUNK_SCHEMA = (
    f"{MODEL} long, resample int, pairs long, squared_error double, "
    "mean double, low double, high double, scatter double"
)


def bootstrap_nse_intervals(
    pairs: DataFrame,
    n_resamples: int = DEFAULT_RESAMPLES,
    seed: int = 42,
    chunk_basins: int = 4096,
) -> DataFrame:
    """Return each model's pooled NSE with its 5th and 95th percentiles over basin resamples.

    Sampling depends only on the seed and basin order, so reruns and task retries are deterministic.
    """
    basin_stats = with_row_number(
        compute_basin_stats(pairs), [BASIN], "position", [MODEL], size="basin_count"
    )
    model_scores = (
        basin_stats.groupBy(MODEL)
        .agg(count("*").alias("basin_count"), *pooled_stats_aggregates())
        .select(MODEL, "basin_count", explained_variance_ratio().alias("nse"))
        .where(col("nse").isNotNull())
    )

    def resample_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("position")
        offset = chunk["position"].iloc[0] - 1
        n_basins = chunk["basin_count"].iloc[0]
        return _weighted_sums(
            chunk, draw_counts(offset, chunk_basins, n_basins, n_resamples, seed)
        )

    bounds = percentile(explained_variance_ratio(), list(INTERVAL_QUANTILES))
    intervals = (
        basin_stats.withColumn("chunk", floor((col("position") - 1) / chunk_basins))
        .groupBy(MODEL, "chunk")
        .applyInPandas(resample_chunk, _CHUNK_SCHEMA)
        .groupBy(MODEL, "resample")
        .agg(*pooled_stats_aggregates())
        .groupBy(MODEL)
        .agg(bounds[0].alias("nse_low"), bounds[1].alias("nse_high"))
    )
    return model_scores.join(intervals, MODEL)


def draw_counts(
    offset: int, chunk_basins: int, n_basins: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return draw counts per resample (row) and basin (column) for the chunk starting at `offset`.

    Each resample's `n_basins` draws are bisected down to the chunk with binomial splits. Each split
    is seeded by its index range, so all chunks compute the same split without coordination and
    together form an exact multinomial sample.
    """
    start, stop = 0, n_basins
    draws = np.full(n_resamples, n_basins)
    while stop - start > chunk_basins:
        middle = start + max(1, (stop - start) // chunk_basins // 2) * chunk_basins
        rng = np.random.default_rng([seed, start, stop])
        left_draws = rng.binomial(draws, (middle - start) / (stop - start))
        if offset < middle:
            stop, draws = middle, left_draws
        else:
            start, draws = middle, draws - left_draws
    size = stop - start
    basin_indices = np.random.default_rng([seed, start, stop]).integers(
        size, size=draws.sum()
    )
    flat_indices = np.repeat(np.arange(n_resamples), draws) * size + basin_indices
    return np.bincount(flat_indices, minlength=n_resamples * size).reshape(
        n_resamples, size
    )


def _weighted_sums(chunk: pd.DataFrame, counts: np.ndarray) -> pd.DataFrame:
    """Aggregate the chunk for each resample that draws from it, weighting basins by draw count."""
    (resample_ids,) = counts.any(axis=1).nonzero()
    counts = counts[resample_ids]
    basin_means = chunk["mean"].to_numpy()
    weights = counts * chunk["pairs"].to_numpy()
    pair_counts = weights.sum(axis=1)
    pooled_mean = weights @ basin_means / pair_counts
    between_basin_scatter = (weights * (basin_means - pooled_mean[:, None]) ** 2).sum(
        axis=1
    )
    return pd.DataFrame(
        {
            MODEL: chunk[MODEL].iloc[0],
            "resample": resample_ids,
            "pairs": pair_counts,
            "squared_error": counts @ chunk["squared_error"].to_numpy(),
            "mean": pooled_mean,
            "low": np.where(counts > 0, chunk["low"].to_numpy(), np.inf).min(axis=1),
            "high": np.where(counts > 0, chunk["high"].to_numpy(), -np.inf).max(axis=1),
            "scatter": counts @ chunk["scatter"].to_numpy() + between_basin_scatter,
        }
    )
