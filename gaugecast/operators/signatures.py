"""Hydrological signatures: summary statistics that describe a river's scale and flow regime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    percentile,
    try_divide,
    when,
)

from gaugecast.columns import BASIN, FLOW, PRECIP
from gaugecast.functions.series import date_ordered_window
from gaugecast.sources.catalog import AREA, with_catchment

# Runoff depth, in inches over one square mile, of one cubic foot per second for one day.
INCHES_PER_CFS_DAY = 0.03719

FLOW_PERCENTILES = {"p05_cfs": 0.05, "p50_cfs": 0.5, "p95_cfs": 0.95}


def compute_flow_signatures(panel: DataFrame) -> DataFrame:
    """Compute mean flow, percentiles, dry-day fraction and flashiness per basin with discharge.

    Flashiness is the Richards-Baker index (Baker et al. 2004), using absolute flow to support tidal
    rivers. `cfs_per_inch` is total discharge divided by total precipitation on days with both.
    The input to the exact percentiles is bounded at one value per calendar day.
    """
    flow, total_precip = col(FLOW), F.sum(PRECIP)
    percentiles = percentile(flow, list(FLOW_PERCENTILES.values()))
    total_paired_flow = F.sum(when(col(PRECIP).isNotNull(), flow))
    return (
        panel.filter(flow.isNotNull())
        .withColumn(
            "change",
            F.abs(flow - coalesce(lag(flow).over(date_ordered_window()), flow)),
        )
        .groupBy(BASIN)
        .agg(
            count("*").alias("flow_days"),
            avg(flow).alias("mean_cfs"),
            *(percentiles[i].alias(name) for i, name in enumerate(FLOW_PERCENTILES)),
            avg((flow <= 0).cast("double")).alias("dry_share"),
            try_divide(F.sum("change"), F.sum(F.abs(flow))).alias("flashiness"),
            when(total_precip > 0, total_paired_flow / total_precip).alias(
                "cfs_per_inch"
            ),
        )
    )


def with_runoff_ratio(signatures: DataFrame, catchments: DataFrame) -> DataFrame:
    """Replace `cfs_per_inch` with `runoff_ratio`, the fraction of precipitation that runs off."""
    runoff_ratio = INCHES_PER_CFS_DAY * col("cfs_per_inch") / col(AREA)
    enriched = with_catchment(signatures, catchments)
    return enriched.select(
        *signatures.columns, runoff_ratio.alias("runoff_ratio")
    ).drop("cfs_per_inch")
