"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from gaugecast.sinks.scratch import Store


def find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Find connected components by reducing `edges` (`node` > `root`) to a star forest.

    Returns one row per non-root node, where `root` is the smallest node in its component. The
    iteration count is logarithmic in component size, regardless of diameter. Each node needs only
    its minimum neighbour, a partial aggregate, so high-degree nodes are not a bottleneck. Each
    step is materialized through `store`, which also truncates the lineage.
    """
    edges = store(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        # Large star: connect each node to the smallest neighbour of its root.
        root_neighbours = store(_get_min_neighbours(edges)).withColumnRenamed(
            "node", "root"
        )
        edges = store(
            edges.join(root_neighbours, "root", "left").select(
                "node", coalesce("smallest", "root").alias("root")
            )
        )
        # Small star: connect each node and all its other roots to its smallest root.
        child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
        edges = store(
            edges.join(store(_get_min_neighbours(edges)), "node")
            .select(child.alias("node"), col("smallest").alias("root"))
            .distinct()
        )
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    has_extra_edges = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
