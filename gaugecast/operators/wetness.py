"""Catchment wetness: the antecedent precipitation index, a decayed sum of past precipitation."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date

from gaugecast.columns import BASIN, DATE, FLOW, PRECIP, WETNESS
from gaugecast.functions.series import date_ordered_window

DEFAULT_DECAY = 0.85
CANDIDATE_DECAYS = tuple(percent / 100 for percent in range(50, 100))

# Truncate the sum once the decay weight reaches this threshold, far below rounding error.
_NEGLIGIBLE_WEIGHT = 1e-100
_MAX_TERMS_PER_PASS = 12


def with_wetness(
    panel: DataFrame, decay: float = DEFAULT_DECAY, name: str = WETNESS
) -> DataFrame:
    """Add the antecedent precipitation index as column `name`.

    The index is 0 on a basin's first row, then the previous row's precipitation plus `decay` times
    the previous index. Null precipitation counts as 0, and date gaps do not reset the index.

    Window functions cannot be recursive, so the sum is computed as a prefix scan. Each pass sums
    several weighted lags of the previous pass, multiplying the number of rows covered. The default
    decay needs three passes, which share a single sort by basin and date.
    """
    if not 0 < decay < 1:
        raise ValueError(f"The decay must lie strictly between 0 and 1, not {decay}")
    lookback_rows = max(2.0, math.log(_NEGLIGIBLE_WEIGHT, decay))
    num_passes = math.ceil(math.log(lookback_rows, _MAX_TERMS_PER_PASS))
    terms_per_pass = math.ceil(lookback_rows ** (1 / num_passes))

    def lag_partial_sum(offset: int) -> Column:
        return F.lag("_decayed", offset, 0.0).over(date_ordered_window())

    partial_sums = panel.withColumn("_decayed", coalesce(PRECIP, lit(0.0)))
    for stride in (terms_per_pass**pass_index for pass_index in range(num_passes)):
        # The first pass lags by one extra row to exclude the current row's precipitation.
        shift, lags = int(stride == 1), range(0, terms_per_pass * stride, stride)
        weighted_lags = (decay**lag * lag_partial_sum(lag + shift) for lag in lags)
        partial_sums = partial_sums.withColumn("_decayed", sum(weighted_lags))
    return partial_sums.withColumn(name, col("_decayed")).drop("_decayed")


def find_best_decays(panel: DataFrame) -> DataFrame:
    """Find the candidate decay whose index correlates best with discharge in each basin.

    Basins with an undefined correlation at the default decay are omitted. The computation is
    vectorized over candidates with NumPy to avoid replicating the panel 50 times. Each task holds
    one basin in memory at a time, with one row per day.
    """
    schema = f"{BASIN} string, n long, default_correlation double, decay double, correlation double"
    series = panel.select(BASIN, unix_date(DATE).alias("day"), FLOW, PRECIP)
    return series.groupBy(BASIN).applyInPandas(_calibrate_basin, schema)


def _calibrate_basin(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    if days[FLOW].nunique() < 2:
        return pd.DataFrame()
    decays = np.array(CANDIDATE_DECAYS)
    wetness = np.zeros((len(days), len(decays)))
    for i, precip in enumerate(days[PRECIP].fillna(0.0).to_numpy()[:-1]):
        wetness[i + 1] = precip + decays * wetness[i]

    wetness = wetness[days[FLOW].notna().to_numpy()]
    flow = days[FLOW].dropna().to_numpy()
    ranges = np.ptp(wetness, axis=0)
    default_idx = CANDIDATE_DECAYS.index(DEFAULT_DECAY)
    if ranges[default_idx] == 0:
        return pd.DataFrame()
    # Scale by the range to avoid underflow when squaring heavily decayed values.
    wetness = (wetness - wetness.mean(axis=0)) / np.where(ranges > 0, ranges, np.nan)
    flow = flow - flow.mean()
    corr = flow @ wetness / (np.linalg.norm(flow) * np.linalg.norm(wetness, axis=0))
    best_idx = np.nanargmax(corr)
    result = {"default_correlation": corr[default_idx], "decay": decays[best_idx]}
    return pd.DataFrame(
        [
            {
                BASIN: days[BASIN].iloc[0],
                "n": len(flow),
                **result,
                "correlation": corr[best_idx],
            }
        ]
    )
