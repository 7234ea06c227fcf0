"""Standardize discharge with per-basin training statistics so rivers of any size are comparable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, try_divide

from gaugecast.columns import BASIN, FLOW
from gaugecast.functions.skill import population_std

FLOW_MEAN = "flow_mean"
FLOW_STD = "flow_std"


def flow_statistics(train_df: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of discharge per basin."""
    return train_df.groupBy(BASIN).agg(
        avg(FLOW).alias(FLOW_MEAN), population_std(FLOW).alias(FLOW_STD)
    )


def standardize_flow(flow_col: str) -> Column:
    """Convert discharge to a per-basin z-score, or null if the standard deviation is zero."""
    return try_divide(col(flow_col) - col(FLOW_MEAN), col(FLOW_STD))


def unstandardize_flow(zscore_col: str) -> Column:
    """Convert a z-score back to discharge, inverting `standardize_flow`."""
    return col(zscore_col) * col(FLOW_STD) + col(FLOW_MEAN)
