"""Document fingerprints from closed syncmers (Edgar, 2021), with words as the alphabet.

A word k-gram is a closed syncmer (an anchor) if its first or last s-gram has the smallest hash of
all its s-grams. Selection depends only on those `k` words, so a passage has the same anchors in
every document that contains it, and every shared passage of `2k - s - 1` words has at least one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    inline_outer,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gaugecast.functions.evaluation import bind
from gaugecast.llm.texts import WORD_PATTERN, null_to_empty

# Anchors are compared between two documents at a time, so 48 hash bits are enough.
_DROPPED_BITS = 16


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the anchor length `k` and the inner s-gram length `s`, in words."""

    k: int = 5
    s: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError(f"Inner runs need 1 to {self.k - 1} words, not {self.s}")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the anchors in order, as structs of `position` (0-based word offset) and `hash`.

        The text is padded with `k - 1` empty words at both ends, so even a single word has an
        anchor. Anchors that start in the leading padding have negative positions. Whitespace only
        acts as a word separator. Text that is null or has no words has no anchors.
        """
        padding = array_repeat(lit(""), self.k - 1)
        words = regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)
        return bind(
            bind(concat(padding, words, padding), self._inner_hashes), self._anchors
        )

    def _inner_hashes(self, words: Column) -> Column:
        def hash_sgram(start: Column) -> Column:
            return xxhash64(
                words[start], *(words[start + offset] for offset in range(1, self.s))
            )

        starts = sequence(lit(0), size(words) - self.s)
        return when(size(words) > 2 * (self.k - 1), transform(starts, hash_sgram))

    def _anchors(self, hashes: Column) -> Column:
        max_offset = self.k - self.s

        def get_sgram_hashes(start: Column) -> list[Column]:
            return [
                hashes[start],
                *(hashes[start + offset] for offset in range(1, max_offset + 1)),
            ]

        def is_closed_syncmer(start: Column) -> Column:
            first, *middle, last = get_sgram_hashes(start)
            return least(first, last) <= least(*middle, lit(2**63 - 1), last)

        def build_anchor(start: Column) -> Column:
            anchor_hash = shiftrightunsigned(
                xxhash64(*get_sgram_hashes(start)), _DROPPED_BITS
            )
            return struct(
                (start - (self.k - 1)).alias("position"), anchor_hash.alias("hash")
            )

        starts = F.filter(
            sequence(lit(0), size(hashes) - max_offset - 1), is_closed_syncmer
        )
        return coalesce(transform(starts, build_anchor), array())


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", syncmers.fingerprint("text").alias("fingerprint"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes; 1 if both are empty."""
    hashes = left["hash"], right["hash"]
    n_shared = size(array_intersect(*hashes))
    n_union = size(array_union(*hashes))
    return coalesce(try_divide(n_shared, n_union), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `position:HASH` entries, one per anchor."""

    def format_anchor(anchor: Column) -> Column:
        return concat_ws(":", anchor["position"].cast("string"), F.hex(anchor["hash"]))

    return concat_ws(" ", transform(fingerprint, format_anchor))


def find_shared_passages(
    pairs: DataFrame, fingerprints: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Find the passages shared by each pair of documents (`left_id`, `right_id`).

    Anchors that occur exactly once in each document are matched by hash. Adjacent or overlapping
    matches with the same offset between the documents are merged into a passage. Returns the pair
    ids with `left_start`, `right_start` and `words`, measured like anchor positions, including
    padding. Pairs with a null or unknown id have no passages. Duplicate pairs and fingerprints
    count once.
    """
    pair_keys = ["left_id", "right_id"]
    pairs = pairs.select(*pair_keys).distinct()

    def get_unique_anchors(side: str) -> DataFrame:
        side_fingerprints = fingerprints.select(
            col("doc_id").alias(f"{side}_id"), "fingerprint"
        )
        return (
            pairs.join(side_fingerprints, f"{side}_id")
            .select(*pair_keys, inline_outer("fingerprint"))
            .groupBy(*pair_keys, "hash")
            .agg(F.min("position").alias(side), F.max("position").alias("last"))
            .filter(col(side) == col("last"))
            .drop("last")
        )

    shift_window = Window.partitionBy(*pair_keys, "shift").orderBy("left")
    after_gap = col("left") - lag("left").over(shift_window) > syncmers.k
    return (
        get_unique_anchors("left")
        .join(get_unique_anchors("right"), [*pair_keys, "hash"])
        .withColumn("shift", col("right") - col("left"))
        .withColumn("after_gap", after_gap)
        .withColumn("passage", count_if("after_gap").over(shift_window))
        .groupBy(*pair_keys, "shift", "passage")
        .agg(
            F.min("left").alias("left_start"),
            F.min("right").alias("right_start"),
            (F.max("left") - F.min("left") + syncmers.k).alias("words"),
        )
        .drop("shift", "passage")
    )
