"""Mix data sources to target weights using weighted fair queueing."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, struct, when

from gaugecast.llm.partitioning import seeded_sort_key, source_sort_key
from gaugecast.llm.texts import word_count
from gaugecast.operators.ranking import with_row_number, with_cumulative_weight
from gaugecast.sinks.scratch import materialize, scratch_tables


class MixtureResult(NamedTuple):
    """Per-document sampling counts and the read schedule for a mixture.

    `documents` has one row per input row: `doc_id`, `source`, `size`, `source_size`, `target`,
    `copies` and `taken` (total words across its copies). `schedule` has one row per copy: `doc_id`,
    `source`, `size`, `epoch` and `offset` (the number of words scheduled before it).
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixtureResult:
    """Sample `docs` (`doc_id`, `source`, `text`) according to the source `weights`.

    The budget is `budget_share` times the total word count, split between sources by `weight`.
    Each source is capped at `max_epochs` passes, and any shortfall is redistributed by weight. Each
    source queues its documents in seeded random order, once per epoch. A copy's virtual finish time
    is its queue's cumulative word count, including itself, divided by the source's target. All
    copies are range-sorted by that time and truncated after the last whole document within the
    budget, so every prefix of the schedule matches the target mixture to within a few documents.
    Cumulative sums run over evenly sized range partitions, so a large source is spread across many
    tasks, and no text is shuffled.

    Null sources are treated as one source. A source without a positive, finite weight gets no
    budget; if it has several weights, the largest is used. Text that is null or has no words has
    size 0 and no copies. Duplicate rows and rows with null ids are queued like any other. Ties in
    finish time are broken by source name.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and at least one epoch is needed"
        )
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select("doc_id", "source", word_count("text").alias("size"))
        )
        doc_sizes = doc_sizes.withColumns(
            {
                "queue": source_sort_key("source"),
                "turn": seeded_sort_key(seed, "doc_id", "size"),
            }
        )
        sources = store(_join_source_weights(doc_sizes, weights))
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        queued_docs = materialize(
            with_cumulative_weight(doc_sizes, "turn", "size", ["queue"])
            .join(_allocate_source_budgets(sources, budget, max_epochs), "queue")
            .withColumn("end", col("rows_below") + col("size"))
            .select("doc_id", "source", "queue", "size", "source_size", "target", "end")
        )
    schedule = _schedule_copies(queued_docs, budget, max_epochs)
    return MixtureResult(
        documents=_count_copies(queued_docs, schedule),
        schedule=schedule.select("doc_id", "source", "size", "epoch", "offset"),
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("key", source_sort_key("source"))
    )
    weight_index = (col("position") - 1) % len(weights)
    weight = lit([float(weight) for weight in weights])[weight_index.cast("int")]
    return with_row_number(sources, ["key"], "position").select(
        "source", weight.alias("weight")
    )


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(source_sort_key("source").alias("queue"))
        .agg(F.max(weight).alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    return source_sizes.join(valid_weights, "queue", "left").fillna({"weight": 0.0})


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, capping each source at `max_epochs` passes."""
    capacity = (max_epochs * col("source_size")).cast("double")
    level = 0.0
    while True:
        is_capped = capacity <= level * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(capacity, level * col("weight")))
        level = next_level


def _schedule_copies(
    queued_docs: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return the document copies that fit within the budget when ordered by virtual finish time."""
    served = col("epoch") * col("source_size") + col("end")
    finish_key = struct(
        (served / col("target")).alias("time"), "queue", served.alias("served")
    )
    copies = (
        queued_docs.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .select("doc_id", "source", "size", "epoch", finish_key.alias("finish"))
    )
    schedule = with_cumulative_weight(copies, "finish", "size").withColumnRenamed(
        "rows_below", "offset"
    )
    return schedule.filter(col("offset") + col("size") <= budget)


def _count_copies(queued_docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Derive each document's copy count from the total words served by its FIFO queue."""
    queue_totals = materialize(
        schedule.groupBy("finish.queue").agg(F.sum("size").alias("served"))
    )
    is_scheduled = (col("size") > 0) & (col("served") >= col("end"))
    copies = when(is_scheduled, expr("(served - end) div source_size + 1")).otherwise(0)
    return queued_docs.join(queue_totals, "queue", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
    )
