"""Cluster basins by flow scale and regime so that a separate model can be fitted per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from gaugecast.columns import BASIN
from gaugecast.functions.numeric import squared
from gaugecast.functions.skill import population_std
from gaugecast.sinks.scratch import materialize

DEFAULT_CLUSTERS = 4
MIN_FLOW_DAYS = 365
CLUSTER_FEATURES = ("scale_z", "flashiness_z", "dry_z")

_MAX_ITERATIONS = 300
_MAX_STARTS = 10


def cluster_basins(
    signatures: DataFrame, cluster_count: int = DEFAULT_CLUSTERS, seed: int = 42
) -> DataFrame:
    """Cluster basins by k-means on the standardized output of `compute_flow_signatures`.

    Basins need at least a year of flow data. Clusters are numbered from 0 in order of their lowest
    basin ID, and there are fewer than `cluster_count` only if there are fewer distinct points.
    `distance` is the Euclidean distance to the cluster centroid.
    """
    points_df = _standardize_signatures(signatures)
    effective_k = (
        points_df.select(*CLUSTER_FEATURES).distinct().limit(cluster_count).count()
    )
    clustered_df = materialize(_assign_groups(points_df, effective_k, seed))
    means = [avg(feature).alias(f"mean_{feature}") for feature in CLUSTER_FEATURES]
    centroids_df = (
        clustered_df.groupBy("group")
        .agg(struct(F.min(BASIN).alias("lowest_id"), "group", *means).alias("centre"))
        .agg(sort_array(collect_list("centre")).alias("centres"))
        .select(posexplode("centres").alias("cluster_id", "centre"))
        .select("cluster_id", "centre.*")
    )
    distance = sqrt(
        sum(
            squared(col(feature) - col(f"mean_{feature}"))
            for feature in CLUSTER_FEATURES
        )
    )
    # The broadcast side has one row per cluster.
    joined_df = clustered_df.join(broadcast(centroids_df), "group")
    return joined_df.select(
        BASIN, *CLUSTER_FEATURES, "cluster_id", distance.alias("distance")
    )


def _standardize_signatures(signatures: DataFrame) -> DataFrame:
    has_enough_data = (col("flow_days") >= MIN_FLOW_DAYS) & col(
        "flashiness"
    ).isNotNull()
    eligible_df = signatures.filter(has_enough_data & (col("mean_cfs") > 0))
    unscaled_df = eligible_df.select(
        BASIN, log1p("mean_cfs"), "flashiness", "dry_share"
    ).toDF(BASIN, *CLUSTER_FEATURES)
    unscaled_df = materialize(unscaled_df)
    moments = unscaled_df.agg(
        *(array(avg(feature), population_std(feature)) for feature in CLUSTER_FEATURES)
    ).first()
    return unscaled_df.withColumns(
        {
            feature: (col(feature) - mean) / std if std else lit(0.0)
            for feature, (mean, std) in zip(CLUSTER_FEATURES, moments, strict=True)
        }
    )


def _assign_groups(points: DataFrame, cluster_count: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    if cluster_count < 2:
        return points.withColumn("group", lit(0))
    vectors_df = VectorAssembler(
        inputCols=list(CLUSTER_FEATURES), outputCol="features"
    ).transform(points)
    estimator = KMeans(
        k=cluster_count,
        predictionCol="group",
        initSteps=5,
        tol=0.0,
        maxIter=_MAX_ITERATIONS,
    )
    for attempt in range(_MAX_STARTS):
        model = estimator.setSeed(seed + attempt).fit(vectors_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == cluster_count:
            return model.transform(vectors_df).drop("features")
    raise RuntimeError(
        f"None of {_MAX_STARTS} starts of k-means filled all {cluster_count} groups"
    )
