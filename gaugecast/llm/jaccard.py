"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets into one node, so duplicates add no further work.
2. Prune sets with too many unique shingles to reach the threshold with any other set.
3. Order the remaining sets' shingles globally by descending frequency. The sorted sets form one
   prefix tree, which is partitioned into blocks of bounded size.
4. Apply prefix filtering: similar sets share one of their rarest shingles, so a set probes only
   its own block and the blocks containing such a shingle. When only groups are needed, it also
   skips blocks it is already connected to.
5. Tasks emit link counts and spanning trees rather than pairs, and the trees are merged into
   connected components.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from gaugecast.llm.blocked_tree import BlockedTree, min_overlap
from gaugecast.llm.components import find_connected_components
from gaugecast.llm.partitioning import broadcast_if_small
from gaugecast.llm.texts import map_texts, split_batches, encode_utf8
from gaugecast.sinks.scratch import Store, materialize, scratch_tables

# The two halves of a set's 128-bit digest.
_SET_KEY_COLUMNS = ["set_key", "set_check"]

_GROUP_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Link rows of `docs` (`doc_id`, `text`) whose shingle sets meet the Jaccard `threshold`.

    A shingle is `width` consecutive words with ASCII letters lowercased; a shorter text is one
    shingle. No links are dropped: a large group of near-duplicates uses more tasks, not larger
    ones. Each task holds about `block_shingles` shingles in its tree and as many in its probes.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other rows it is linked to). Text that is
    null or has no words has no shingles or links. The threshold is inclusive. Duplicate rows are
    linked to each other. Rows with null ids are linked like any other, and a component with only
    null ids has a null `component_id`.
    """
    with scratch_tables(docs.sparkSession) as store:
        doc_sets, sets, tree = _build_tree(
            docs, width, threshold, block_shingles, store
        )
        links = tree.all_links()
        roots = find_connected_components(links.filter("node != root"), store)
        sets = sets.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
        grouped = _with_components(doc_sets, sets, roots, store)
        return materialize(grouped.select(*_GROUP_COLUMNS, n_links.alias("n_links")))


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return the result of `jaccard_join` without `n_links`, with the same edge-case handling.

    Counting links among n distinct near-duplicates of one text takes O(n^2) work. Grouping only
    needs connectivity, so this skips comparisons across blocks that are already connected. The
    work is O(n) when near-duplicates are similar to their most representative member or to their
    neighbours in the tree.
    """
    with scratch_tables(docs.sparkSession) as store:
        doc_sets, sets, tree = _build_tree(
            docs, width, threshold, block_shingles, store
        )
        grouped = _with_components(doc_sets, sets, tree.components(), store)
        return materialize(grouped.select(*_GROUP_COLUMNS))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingle hashes of a UTF-8 text in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - max(width - 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        # One round of a multiply-xorshift mixer; the factor is 2^64 over the golden ratio.
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _shingle_texts(
    df: DataFrame, width: int, hash_share: Fraction = Fraction(1)
) -> DataFrame:
    """Replace `text` with its shingle set's digest, `size` and `tokens`.

    `tokens` contains only the hashes in the lowest `hash_share` fraction of the hash range.
    """
    max_hash = np.uint64(min(hash_share, 1) * (2**64 - 1) // 1)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = [shingle_hashes(text, width) for text in batch["text"].to_pylist()]
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            tokens = [hashes[hashes <= max_hash].view(np.int64) for hashes in sets]
            yield (
                batch.drop_columns("text")
                .append_column("set_key", pa.array(digests[0::2]))
                .append_column("set_check", pa.array(digests[1::2]))
                .append_column("size", pa.array(map(len, sets), pa.int64()))
                .append_column("tokens", pa.array(tokens, pa.list_(pa.int64())))
            )

    added_fields = "set_key long, set_check long, size long, tokens array<long>"
    schema = f"{df.drop('text').schema.toDDL()}, {added_fields}"
    return map_texts(
        df.withColumn("text", encode_utf8("text")), shingle_batches, schema
    )


def _build_tree(
    docs: DataFrame, width: int, threshold: float, block_shingles: int, store: Store
) -> tuple[DataFrame, DataFrame, BlockedTree]:
    """Return the document-to-set mapping, the distinct sets and a prefix tree of candidate sets."""
    if width < 1 or not 0 < threshold <= 1 or block_shingles < 1:
        raise ValueError(
            "Width and block size must be positive, and the threshold in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select("doc_id", "text")
    doc_sets, sets = _deduplicate_sets(texts, width, ratio, store)
    paths = _build_token_paths(texts, sets.filter("may_link"), width, ratio, store)
    return (
        doc_sets,
        sets.drop("size", "may_link"),
        BlockedTree(paths, ratio, block_shingles, store),
    )


def _deduplicate_sets(
    texts: DataFrame, width: int, threshold: Fraction, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the distinct sets with `node` id and `may_link` flag.

    A set can be pruned once more than 1 - threshold of its shingles are known to be unique to it,
    so only twice that fraction of the hash range is counted here, across all documents. Sets that
    are not pruned move to the next stage with all their shingles.
    """
    with scratch_tables(texts.sparkSession) as store_temp:
        doc_sets = store_temp(
            _shingle_texts(texts, width, hash_share=2 * (1 - threshold))
        )
        unique_shingle_counts = (
            doc_sets.select("set_key", explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
            .filter(col("set_key") == col("other"))
            .groupBy("set_key")
            .agg(count("*").alias("own"))
        )
        may_meet_threshold = col("size") - coalesce("own", lit(0)) >= min_overlap(
            threshold
        )
        # The count is unreliable when two sets collide on this half of the digest.
        has_key_collision = count("*").over(Window.partitionBy("set_key")) > 1
        sets = (
            doc_sets.filter("size > 0")
            .groupBy(*_SET_KEY_COLUMNS, "size")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .join(unique_shingle_counts, "set_key", "left")
            .withColumn("may_link", may_meet_threshold | has_key_collision)
            .withColumn("node", monotonically_increasing_id())
        )
        return store(doc_sets.drop("tokens")), store(sets.drop("own"))


def _build_token_paths(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Return each set's shared `tokens` by descending frequency, dropping sets with too few."""
    set_keys = sets.select("first_id", "node", col("set_key").alias("wanted_key"))
    representatives = texts.join(
        broadcast_if_small(set_keys), col("doc_id").eqNullSafe(col("first_id"))
    )
    with scratch_tables(texts.sparkSession) as store_temp:
        full_sets = store_temp(
            _shingle_texts(representatives.select("node", "wanted_key", "text"), width)
            .filter(col("set_key") == col("wanted_key"))
            .select("node", "tokens")
        )
        tokens = full_sets.select("node", explode("tokens").alias("token"))
        shared_tokens = store_temp(tokens.groupBy("token").count().filter("count > 1"))
        sorted_tokens = sort_array(collect_list(struct("count", "token")), asc=False)
        return store(
            tokens.join(shared_tokens, "token")
            .repartition("node")
            .groupBy("node")
            .agg(
                array_distinct(sorted_tokens["token"]).alias("tokens"),
                F.max("count").alias("top"),
                F.sum("count").alias("support"),
            )
            .join(sets.select("node", "size", "copies"), "node")
            .filter(size("tokens") >= min_overlap(threshold))
        )


def _with_components(
    doc_sets: DataFrame, sets: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Add `n_shingles` and `component_id` to each row, plus its set's columns if it has links."""
    members = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    linked_sets = store(
        sets.join(members, "node", "left")
        .filter("root is not null or copies > 1")
        .withColumn("root", coalesce("root", "node"))
    )
    component_ids = store(
        linked_sets.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return doc_sets.join(
        linked_sets.join(component_ids, "root"), _SET_KEY_COLUMNS, "left"
    ).withColumns(
        {"n_shingles": col("size"), "component_id": coalesce("component_id", "doc_id")}
    )
