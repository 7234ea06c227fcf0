"""Filter, replicate and deduplicate documents while preserving all of their columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, explode, lit, struct

from gaugecast.llm.partitioning import broadcast_if_small
from gaugecast.sinks.scratch import materialize


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Repeat each row of `docs` according to `copies`, a count or boolean column of `decisions`.

    Decisions are joined on `doc_id`, using the maximum if an id has several. Rows without an id or
    a decision are kept once. Only counts other than 1 are joined, so the texts are not shuffled as
    long as those overrides are small enough to broadcast.
    """
    overrides = materialize(
        decisions.groupBy("doc_id")
        .agg(F.max(copies.cast("int")).alias("copies"))
        .filter("doc_id is not null and copies != 1")
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    repeat_expr = explode(array_repeat(lit(0), coalesce("copies", lit(1))))
    return (
        keyed_docs.join(broadcast_if_small(overrides), "doc_id", "left")
        .select("document", repeat_expr)
        .select("document.*")
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, shuffling only the rows with duplicate ids."""
    id_counts = docs.groupBy(struct("doc_id").alias("id")).count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select("id"))
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    keyed_docs = docs.select(
        struct("doc_id").alias("id"), "text", struct("*").alias("document")
    )
    deduplicated = keyed_docs.join(duplicate_ids, "id", "left_semi").dropDuplicates(
        ["id", "text"]
    )
    return (
        keyed_docs.join(duplicate_ids, "id", "left_anti")
        .union(deduplicated)
        .select("document.*")
    )
