"""Test that each corpus pipeline stage applies its transformation and changes nothing else."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline as pipeline
from gaugecast.llm import partitioning
from gaugecast.llm.pieces import load_piece_model
from gaugecast.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    generate_prose,
    collect_sorted_rows,
    apply_random_edits,
)


@pytest.fixture
def folder(sample_tables):
    return str(sample_tables / "sf0.01")


def collect_retained_docs(spark, stage, rows, folder=None):
    docs = documents(spark, rows)
    retained_df = stage(spark, docs, folder)
    assert retained_df.dtypes == docs.dtypes
    return collect_sorted_rows(retained_df.select("doc_id", "text"))


def test_pipeline_end_to_end(spark, folder):
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    labels = dict(
        read_table(spark, folder, "labels").select("doc_id", "quality").collect()
    )
    rows = pipeline.run_pipeline(spark, folder).toArrow().to_pylist()
    copies = Counter(row["doc_id"] for row in rows)
    assert len(copies) > len(texts) / 2 and 1 < max(copies.values()) <= 3
    assert all(labels.get(doc_id, 1) for doc_id in copies)
    assert len({texts[doc_id] for doc_id in copies}) == len(copies)
    tokenizer = SentencePieceProcessor(model_proto=load_piece_model().serialized)
    assert all(
        tokenizer.decode(row["token_ids"]) == texts[row["doc_id"]] for row in rows
    )


def test_quality_stage_drops_only_low_quality_texts(spark, folder):
    sample = (
        read_table(spark, folder, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    labels = dict(
        read_table(spark, folder, "labels").select("doc_id", "quality").collect()
    )
    edge_cases = [
        (5000, None),
        (5001, ""),
        *[(5002, generate_low_quality_text(0, 50_000))] * 2,
        (None, generate_low_quality_text(1, 50)),
    ]
    retained_ids = {
        doc_id
        for doc_id, _ in collect_retained_docs(
            spark, pipeline.drop_low_quality, sample + edge_cases, folder
        )
    }
    assert retained_ids & set(labels) == {
        doc_id for doc_id, label in labels.items() if label
    }
    assert retained_ids & {doc_id for doc_id, _ in edge_cases} == {None}


@pytest.mark.usefixtures("as_if_large")
def test_exact_deduplication_keeps_one_row_per_text(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
    long_text = generate_prose(1, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Same"),
        *[(4, "same")] * 2,
        (5, long_text),
        (6, long_text),
        (None, "x"),
    ]
    expected = [(2, ""), (4, "same"), (6, long_text), (None, "x")]
    assert collect_retained_docs(spark, pipeline.drop_exact_copies, rows) == expected


def test_near_deduplication_keeps_one_document_per_group(spark):
    long_text = generate_prose(1, 50_000)
    short_text = generate_prose(2, 100)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, apply_random_edits(long_text, 200, 1)),
        *[(5, short_text)] * 2,
    ]
    rows.append((None, "no id"))
    expected = [(1, None), (2, ""), (3, long_text), (5, short_text), (None, "no id")]
    assert collect_retained_docs(spark, pipeline.drop_near_copies, rows) == expected


def test_mixing_stage_downsamples_and_upsamples(spark):
    rows = [(n, "one", "a") for n in range(10, 19)] + [
        (1, "two words", None),
        (2, None),
        (3, ""),
    ]
    copies = Counter(
        text for _, text in collect_retained_docs(spark, pipeline.mix_to_weights, rows)
    )
    assert copies == {"one": 5, "two words": 3}


def test_tokenization_stage_encodes_every_copy(spark):
    docs = documents(spark, [*[(1, "the river")] * 2, (2, None), (None, "")])
    counts = pipeline.tokenize(spark, docs, None).select("doc_id", "n_tokens")
    assert collect_sorted_rows(counts) == [(1, 2), (1, 2), (2, 0), (None, 0)]


@pytest.mark.parametrize("name", dict(pipeline.STAGES))
def test_empty_input(spark, folder, name):
    assert dict(pipeline.STAGES)[name](spark, documents(spark, []), folder).isEmpty()
