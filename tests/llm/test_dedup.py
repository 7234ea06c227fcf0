"""Test exact deduplication against a brute-force reference that groups by full text."""

import hashlib

import pytest
from pyspark.sql.functions import col

from gaugecast.llm.dedup import content_defined_chunks, find_exact_duplicates
from gaugecast.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import documents, generate_prose, collect_sorted_rows

LONG_TEXT = generate_prose(1, 30_000)
ROWS = [
    *enumerate(
        [None, "", " ", "Straße", "STRAßE", "É", "é", "a. b.", "b.a. ", "a.a.", "a."]
    ),
    *zip(range(20, 24), [LONG_TEXT, LONG_TEXT + " ", LONG_TEXT, "x" * 300_000]),
    *[(30, "repeated")] * 2,
    (30, "same id"),
    (None, "repeated"),
    (None, "no id"),
    *((n, generate_prose(n % 7, 200)) for n in range(100, 160)),
]


def brute_force_dedup(rows, normalize):
    texts = [normalize((text or "").encode()) for _, text in rows]
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        ids = [row[0] for row, other in zip(rows, texts) if other == text]
        keep_id = max(set(ids) - {None}, default=None)
        digest = hashlib.sha256(text).hexdigest()
        expected.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    return sorted(expected, key=repr)


def test_duplicate_groups_match_reference_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    expected = run_sql(data_dir, EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_rows(exact_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_groups_edge_cases_correctly_despite_hash_collisions(spark, hash_bits):
    groups = find_exact_duplicates(
        documents(spark, ROWS), chunk_bytes=300, hash_bits=hash_bits
    )
    assert collect_sorted_rows(groups) == brute_force_dedup(ROWS, bytes.lower)


def test_supports_case_sensitive_matching(spark):
    groups = find_exact_duplicates(documents(spark, ROWS[:8]), fold_case=False)
    assert collect_sorted_rows(groups) == brute_force_dedup(ROWS[:8], bytes)


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    texts = [
        LONG_TEXT,
        f"New start. {LONG_TEXT[:9000]} inserted {LONG_TEXT[9000:]}",
        "🙂" * 9000,
        "",
    ]
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    chunks = [
        row[0]
        for row in docs.select(content_defined_chunks(col("text"), 1024)).collect()
    ]
    assert list(map("".join, chunks)) == texts
    assert len(LONG_TEXT.encode()) / len(chunks[0]) == pytest.approx(1024, rel=0.25)
    assert len(set(chunks[0]) - set(chunks[1])) <= 3


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
