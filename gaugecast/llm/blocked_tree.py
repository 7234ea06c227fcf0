"""Partition a corpus-wide prefix tree into blocks and select the blocks each set must probe."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from gaugecast.llm.components import find_connected_components
from gaugecast.llm.prefix_tree import LINKS_SCHEMA, similarity_join_block
from gaugecast.operators.ranking import with_cumulative_weight
from gaugecast.sinks.scratch import Store

# Maximum number of sets per block, regardless of set size.
_MAX_BLOCK_SETS = 512


def min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this `size` must share with any match."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


class BlockedTree:
    """Sorted prefix tree paths, each assigned to a `home` block of about `block_shingles` tokens.

    Each path has its set's `node`, `size` and `copies`, its ordered `tokens`, and their maximum
    (`top`) and total (`support`) frequency. Similar sets share one of their rarest tokens, so a set
    only needs to probe blocks containing such a token. A probe is a (`node`, `block`) row.
    """

    def __init__(
        self, paths: DataFrame, threshold: Fraction, block_shingles: int, store: Store
    ):
        self._paths = paths
        self._ratio = threshold
        self._store = store
        self._block_shingles = block_shingles
        length = size("tokens")
        # Use the first and middle tokens as a proxy for the full path when sorting into blocks.
        middle_token = col("tokens")[(length / 2).cast("int")]
        sort_key = struct(
            "top", col("tokens")[0].alias("start"), middle_token.alias("middle"), "node"
        )
        weight = greatest(length, lit(block_shingles // _MAX_BLOCK_SETS))
        weighted_nodes = store(
            paths.select("node", sort_key.alias("place"), weight.alias("load"))
        )
        self._homes = store(
            with_cumulative_weight(weighted_nodes, "place", "load").select(
                "node", "load", expr(f"rows_below div {block_shingles}").alias("home")
            )
        )

    def all_links(self) -> DataFrame:
        """Run `similarity_join_block` across blocks, comparing each similar pair exactly once."""
        rare_tokens = self._rare_tokens(self._homes)
        token_blocks = self._store(
            rare_tokens.select("token", col("home").alias("block")).distinct()
        )
        probes = rare_tokens.join(token_blocks, "token").filter("block > home")
        return self._walk(self._distinct(probes), at_home=True)

    def components(self) -> DataFrame:
        """Return the connected components of the similarity graph, skipping redundant edges.

        The first pass joins each block with itself and the hub sets, which connects most of each
        near-duplicate cluster. The second pass targets only sets still in different components.
        """
        edges = self._walk(self._hub_visits(), at_home=True)
        roots = find_connected_components(edges.filter("node != root"), self._store)
        probes = self._visits_between(roots)
        if probes.isEmpty():
            return roots
        cross_edges = (
            self._walk(probes, at_home=False).filter("node != root").drop("links")
        )
        return find_connected_components(roots.unionByName(cross_edges), self._store)

    def _rare_tokens(self, assignments: DataFrame) -> DataFrame:
        """Explode `assignments` by rare token, adding the set's mean token frequency (`typical`)."""
        rarest = F.slice("tokens", min_overlap(self._ratio).cast("int"), size("tokens"))
        mean_frequency = (col("support") / col("size")).alias("typical")
        rare_tokens = self._paths.select(
            "node", mean_frequency, rarest.alias("rarest")
        ).join(assignments, "node")
        return rare_tokens.withColumn("token", explode("rarest")).drop("rarest")

    def _hub_visits(self) -> DataFrame:
        """Return probes from each rare token's hub to the other blocks containing that token.

        The hub is the set with the highest mean token frequency among those sharing the token.
        """
        token_blocks = self._store(
            self._rare_tokens(self._homes)
            .groupBy("token", col("home").alias("block"))
            .agg(
                max_by("node", "typical").alias("best"),
                F.max("typical").alias("typical"),
            )
        )
        hubs = self._store(
            token_blocks.groupBy("token")
            .agg(max_by("best", "typical").alias("node"), count("*").alias("blocks"))
            .filter("blocks > 1")
        )
        probes = token_blocks.join(hubs, "token").select("node", "block").distinct()
        return self._distinct(probes.join(self._homes, "node").filter("block != home"))

    def _visits_between(self, roots: DataFrame) -> DataFrame:
        """Return probes that compare sets in different components that share a rare token.

        For each token, the component with the most occurrences sends no probes and is probed by
        the others. Among the remaining components, the set in the earlier block sends the probe.
        """
        assignments = self._homes.join(roots, "node", "left")
        rare_tokens = self._rare_tokens(
            assignments.withColumn("root", coalesce("root", "node"))
        )
        shared_tokens = self._store(
            rare_tokens.groupBy("token", "root")
            .count()
            .groupBy("token")
            .agg(
                max_by("root", "count").alias("largest"), count("*").alias("components")
            )
            .filter("components > 1")
        )
        rare_tokens = self._store(
            rare_tokens.drop("typical").join(shared_tokens.drop("components"), "token")
        )
        token_blocks = self._store(
            rare_tokens.groupBy("token", col("home").alias("block")).agg(
                bool_or(col("root") == col("largest")).alias("has_largest"),
                when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
            )
        )
        return self._distinct(
            rare_tokens.filter("root != largest")
            .join(token_blocks, "token")
            .filter("block > home or (block < home and has_largest)")
            .filter(~col("root").eqNullSafe(col("only_root")))
        )

    def _distinct(self, probes: DataFrame) -> DataFrame:
        return self._store(probes.select("node", "load", "block").distinct())

    def _walk(self, probes: DataFrame, at_home: bool) -> DataFrame:
        """Join probes against their target blocks. If `at_home`, also self-join each block."""
        # Salt heavily probed blocks: replicate the block across tasks and split its probes.
        part_count = ceil(F.sum("load") / self._block_shingles).alias("n")
        parts_per_block = self._store(probes.groupBy("block").agg(part_count))
        probe_side = probes.join(parts_per_block, "block").select(
            "node",
            "block",
            pmod(xxhash64("node"), "n").alias("part"),
            lit(False).alias("stored"),
        )
        build_side = (
            self._homes.withColumnRenamed("home", "block")
            .join(parts_per_block, "block", "left" if at_home else "inner")
            .withColumn("part", explode(sequence(lit(0), coalesce("n", lit(1)) - 1)))
            .select("node", "block", "part", lit(True).alias("stored"))
        )
        threshold = self._ratio
        return self._store(
            build_side.unionByName(probe_side)
            .withColumn("probe", ~col("stored") | (lit(at_home) & (col("part") == 0)))
            .join(self._paths.select("node", "size", "copies", "tokens"), "node")
            .groupBy("block", "part")
            .applyInArrow(
                lambda group: similarity_join_block(group, threshold), LINKS_SCHEMA
            )
        )
