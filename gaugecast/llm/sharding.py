"""Sharding by stratified interleaving, so each shard keeps the corpus's source distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, expr, length, struct, xxhash64

from gaugecast.llm.partitioning import seeded_sort_key, source_sort_key
from gaugecast.llm.texts import encode_utf8
from gaugecast.operators.ranking import with_row_number
from gaugecast.sinks.scratch import scratch_tables


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `source`, `text`) a `shard` and a `slot` within it.

    Each source's rows are put in a seeded random order, and row i of n gets the fractional rank
    (i - 1/2) / n. Sorting by that rank interleaves the sources evenly, so any contiguous range has
    their overall proportions. The sorted rows are split into shards whose row counts differ by at
    most one; slots are consecutive from 0. Both rankings use evenly sized range partitions, so a
    large source is spread over many tasks, and no text is shuffled.

    The result also has `doc_id`, `source`, `n_bytes`, `text_crc32` and the 64-bit `text_hash`,
    which readers can use to validate a shard. A null text has zero bytes, null sources are treated
    as one source, and duplicate rows and rows without an id each get a slot. With fewer rows than
    shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    n_bytes = length(encode_utf8("text")).cast("long").alias("n_bytes")
    doc_metadata = docs.select("doc_id", "source", n_bytes, *_text_checksums())
    with scratch_tables(docs.sparkSession) as store:
        keyed_docs = store(doc_metadata).withColumns(
            {
                "stratum": source_sort_key("source"),
                "turn": seeded_sort_key(seed, "doc_id", "text_hash"),
            }
        )
        ranked = with_row_number(
            keyed_docs, ["turn"], "rank", group_by=["stratum"], size="stratum_rows"
        )
    fraction = (col("rank") - 0.5) / col("stratum_rows")
    fractional_ranks = ranked.select(
        *doc_metadata.columns, "stratum", fraction.alias("fraction")
    )
    interleaved = with_row_number(
        fractional_ranks, ["fraction", "stratum"], "position", size="total"
    )
    shard = expr(f"(position - 1) * {num_shards} div total")
    shard_start = expr(f"(shard * total + {num_shards - 1}) div {num_shards}")
    return interleaved.withColumn("shard", shard.cast("int")).select(
        *doc_metadata.columns,
        "shard",
        (col("position") - 1 - shard_start).alias("slot"),
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write the texts to a new Parquet directory, partitioned by `shard`.

    `assignment` is the result of `assign_shards` for `docs`. A large shard is written by multiple
    tasks; reading its files in name order returns the rows in slot order.
    """
    doc_key = struct("doc_id", "source", *_text_checksums()).alias("identity")
    assignment_key = struct("doc_id", "source", "text_crc32", "text_hash").alias(
        "identity"
    )
    texts = docs.select(doc_key, "text").dropDuplicates(["identity"])
    slots = assignment.select(assignment_key, "shard", "slot", "doc_id", "source")
    sharded_docs = slots.join(texts, "identity").drop("identity")
    sharded_docs.orderBy("shard", "slot").write.parquet(output_dir, partitionBy="shard")


def _text_checksums() -> list[Column]:
    """Return checksums to distinguish texts with duplicate or null ids. CRC32 alone would collide."""
    return [
        crc32(encode_utf8("text")).alias("text_crc32"),
        xxhash64(encode_utf8("text")).alias("text_hash"),
    ]
