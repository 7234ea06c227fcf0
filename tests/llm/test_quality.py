"""Test the co-trained quality classifier on documents with held-out labels."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from gaugecast.llm import quality
from gaugecast.llm.quality import CoTrainingSettings, score_quality
from gaugecast.llm.queries import quality_scores
from gaugecast.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    generate_prose,
    collect_sorted_rows,
    table,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_held_out_accuracy_and_calibration(spark, sample_tables):
    docs, labels = (
        read_table(spark, sample_tables / "sf0.1", n) for n in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scores = score_quality(docs, labels.where(~is_held_out))
    rows = scores.join(labels.where(is_held_out), "doc_id").toPandas()
    keep_rates = rows.groupby("quality").keep.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.03
    assert ((rows.quality_score - rows.quality) ** 2).mean() < 0.01
    for score_col in ("content_score", "metadata_score"):
        assert rows[score_col].mean() == pytest.approx(rows.quality.mean(), abs=0.03)


def test_scores_are_independent_of_partitioning(spark, sample_tables):
    folder = sample_tables / "sf0.001"
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    assert_same_rows(
        score_quality(docs.repartition(5), labels), quality_scores(spark, folder)
    )


def test_co_training_pseudo_labels_unlabelled_sources(spark, monkeypatch):
    rows = [
        (
            n,
            generate_prose(n, 80) if n % 2 else generate_low_quality_text(n, 80),
            "labelled",
        )
        for n in range(120)
    ]
    rows += [(n, generate_prose(n, 80), "journal") for n in range(200, 400)]
    rows += [
        (n, generate_low_quality_text(n, 80), "spam farm") for n in range(400, 600)
    ]
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(120)])
    original_fit, train_sets = quality._fit_view, {}

    def fit_spy(view, train_set, held_out):
        train_sets[view] = train_set
        return original_fit(view, train_set, held_out)

    monkeypatch.setattr(quality, "_fit_view", fit_spy)
    settings = CoTrainingSettings(
        max_labelled=100, rounds=2, labels_per_round=100, confidence=0.9
    )
    scores = score_quality(documents(spark, rows), labels, training=settings).toPandas()
    unlabelled = scores[scores.doc_id >= 200]
    assert (unlabelled.keep == (unlabelled.doc_id < 400)).all()
    assert (
        (unlabelled.metadata_score > 0.5) == (unlabelled.doc_id < 400)
    ).mean() > 0.95
    labelled_train_rows = train_sets["metadata"][train_sets["metadata"].doc_id < 200]
    assert len(labelled_train_rows) <= 76
    assert set(train_sets["metadata"].teacher.dropna()) == {"content"}


def test_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_prose(n, 80) if n % 2 else generate_low_quality_text(n, 80))
        for n in range(80)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, " \n"),
        (None, generate_prose(1, 90)),
        *[(103, generate_low_quality_text(1, 90))] * 2,
    ]
    edge_cases.append((104, generate_low_quality_text(3, 200_000)))
    labels = [(n, n % 2) for n in range(80)] * 2
    labels += [(1, None), (None, 0), (3, 7), (103, 0), (103, 1), (999, 1)]
    docs = documents(spark, rows + edge_cases).withColumn(
        "lang", when(col("doc_id") < 50, "en")
    )
    scores = score_quality(docs, table(spark, LABELS_SCHEMA, labels))
    assert collect_sorted_rows(
        scores.where("doc_id is null or doc_id >= 100").select("doc_id", "keep")
    ) == [
        *((n, False) for n in (100, 101, 102, 103, 103, 104)),
        (None, True),
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_keeps_all_texts_when_labels_are_insufficient(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, "others")]).drop("source")
    scores = score_quality(docs, table(spark, LABELS_SCHEMA, labels)).select(
        "quality_score", "keep"
    )
    assert collect_sorted_rows(scores) == [(pytest.approx(score), True)] * 2


def test_classifies_with_two_labels_and_no_calibration_set(spark):
    docs = documents(
        spark, [(1, generate_prose(1, 80)), (2, generate_low_quality_text(3, 80))]
    )
    scores = score_quality(docs, table(spark, LABELS_SCHEMA, [(1, 1), (2, 0)]))
    assert collect_sorted_rows(scores.select("doc_id", "keep")) == [
        (1, True),
        (2, False),
    ]


def test_empty_input(spark):
    assert score_quality(
        documents(spark, []), table(spark, LABELS_SCHEMA, [(1, 1)])
    ).isEmpty()
