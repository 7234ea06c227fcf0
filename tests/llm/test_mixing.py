"""Test weighted fair queueing against hand-computed targets and a replay of the schedule."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from gaugecast.llm.mixing import assign_round_robin_weights, mix_sources
from gaugecast.llm.queries import source_mixture
from tests.helpers import INF, NAN, assert_same_rows
from tests.llm.corpus import documents, collect_sorted_rows, table

WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def source(name, first_id, sizes):
    return [(first_id + n, "word " * size, name) for n, size in enumerate(sizes)]


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_shortfall_from_small_sources(spark):
    rows = source("large", 0, [5, 10, 15] * 88) + source("small", 500, [10] * 3)
    rows += source(None, 600, [11] * 30)
    docs = documents(spark, rows)
    weights = table(spark, WEIGHTS_SCHEMA, [("large", 2), ("small", 1), (None, 1.2)])
    mix = mix_sources(docs, weights)
    # "small" is capped at 90 of 3,000 words. The null source is capped only after redistribution.
    targets = {"small": 90, None: 990, "large": 1920}
    assert dict(mix.documents.select("source", "target").collect()) == pytest.approx(
        targets
    )

    schedule = mix.schedule.orderBy("offset").collect()
    word_counts = Counter()
    finish_times = []
    for entry in schedule:
        word_counts[entry.source] += entry.size
        finish_times.append(round(word_counts[entry.source] / targets[entry.source], 9))
    assert finish_times == sorted(finish_times)
    assert [e.offset for e in schedule] == [0, *accumulate(e.size for e in schedule)][
        :-1
    ]
    assert 3000 - 15 < word_counts.total() <= 3000
    assert word_counts == pytest.approx(targets, abs=15)

    copies = Counter(entry.doc_id for entry in schedule)
    for row in mix.documents.collect():
        assert (row.copies, row.taken) == (
            copies[row.doc_id],
            copies[row.doc_id] * row.size,
        )
    assert_same_rows(mix_sources(docs.repartition(3), weights).documents, mix.documents)


def test_edge_case_rows_and_weights(spark):
    rows = [(1, None, "a"), (2, " ", "a"), *[(3, "x y", "a")] * 2, (None, "x\ty", "a")]
    rows.append((4, "", "b"))
    rows += [
        (5, "x " * 100_000, "unweighted"),
        (6, "x", "nan"),
        (7, "x", "inf"),
        (8, "x", "minus"),
    ]
    weights = [
        ("a", 1),
        ("a", None),
        ("b", 5),
        ("nan", NAN),
        ("inf", INF),
        ("minus", -1),
        ("z", 9),
    ]
    mix = mix_sources(
        documents(spark, rows), table(spark, WEIGHTS_SCHEMA, weights), max_epochs=2
    )
    expected = [
        (1, 0),
        (2, 0),
        (3, 4),
        (3, 4),
        (4, 0),
        (5, 0),
        (6, 0),
        (7, 0),
        (8, 0),
        (None, 4),
    ]
    assert collect_sorted_rows(mix.documents.select("doc_id", "taken")) == expected


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "src10", "src2", "é", None]
    weights = assign_round_robin_weights(
        documents(spark, [(1, "", name) for name in names * 2]), (1, 2, 3, 4)
    )
    assert dict(weights.collect()) == dict(zip(names, [1, 2, 3, 4, 1, 2]))


def test_sample_sources_are_within_one_document_of_target(spark, sample_tables):
    rows = source_mixture(spark, sample_tables / "sf0.01").toPandas()
    sources = rows.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= rows["size"].max()
    assert rows.copies.max() <= 3


def test_empty_input(spark):
    docs = documents(spark, [])
    assert all(
        df.isEmpty() for df in mix_sources(docs, assign_round_robin_weights(docs, (1,)))
    )
