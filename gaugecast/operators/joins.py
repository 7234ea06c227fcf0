"""Join helpers that tolerate heavily skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gaugecast.sinks.scratch import materialize

# Amounts to a few megabytes for narrow rows of numbers and short strings.
MAX_BROADCAST_ROWS = 100_000
# Maximum size of the key hash bitmap in 64-bit words, regardless of key cardinality.
BITMAP_WORDS = 2**19


def join_summaries(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join `rows` to a narrow summary table with one row per group.

    The summaries are materialized and counted first, then broadcast if small enough. Otherwise both
    sides are shuffled and adaptive query execution (AQE) splits skewed partitions. The extra hash
    join key stops a downstream aggregation on the same keys from reusing the join's partitioning,
    which would make AQE skip that optimization.
    """
    summaries = materialize(summaries)
    if summaries.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(summaries), list(keys))
    rows, summaries = (
        df.withColumn("_hash", xxhash64(*keys)) for df in (rows, summaries)
    )
    return rows.join(summaries, [*keys, "_hash"]).drop("_hash")


def split_by_bloom_filter(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the keys in `other_df`.

    Uses a broadcast bitmap of key hashes, so a subsequent exact join only has to shuffle the
    possible matches. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def flag_key_presence(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Return one row per distinct key across the tables, with a presence flag for each table.

    Unlike outer joins, this needs a single shuffle, and duplicate keys are combined map-side.
    """
    tagged_keys = (
        table.select(*keys, lit(name).alias("_table")) for name, table in tables.items()
    )
    flags = (bool_or(col("_table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_keys).groupBy(*keys).agg(*flags)
