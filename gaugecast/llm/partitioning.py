"""Partitioning helpers: size-checked broadcasts, range bucketing and deterministic sort keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    concat,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)

# Tens of megabytes, assuming each row holds a few numbers or a digest.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows.

    Expects a materialized table of narrow, fixed-width rows. Broadcasting avoids shuffling the text
    side of a join. Larger tables use a shuffle join, where adaptive execution splits skewed keys.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bucket(key: Column, boundaries: Column, n_boundaries: int) -> Column:
    """Return the bucket index of `key`: the number of boundaries less than or equal to it.

    Uses binary search, so `boundaries` must be an ascending array of `n_boundaries` keys.
    """
    if not n_boundaries:
        return lit(0)

    def advance(bucket: Column, stride: Column) -> Column:
        candidate = bucket + stride
        return when(try_element_at(boundaries, candidate) <= key, candidate).otherwise(
            bucket
        )

    strides = [1 << bit for bit in reversed(range(n_boundaries.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)


def source_sort_key(source: Column | str) -> Column:
    """Return a non-null key that sorts sources by code point, with nulls last."""
    return coalesce(concat(lit("0"), source), lit("1"))


def seeded_sort_key(seed: int, *key_columns: Column | str) -> Column:
    """Return a pseudorandom sort key that depends only on `seed` and `key_columns`."""
    return struct(xxhash64(lit(seed), *key_columns).alias("draw"), *key_columns)
