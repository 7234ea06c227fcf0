"""Tests for closed syncmer fingerprints, text similarity and shared passage detection."""

import pytest
import xxhash
from pyspark.sql.functions import col

from gaugecast.llm.fingerprints import (
    Syncmers,
    fingerprint_documents,
    format_fingerprint,
    jaccard_similarity,
    find_shared_passages,
)
from tests.llm.corpus import documents, generate_prose, collect_sorted_rows


def closed_syncmer_positions(text, k, s):
    """Compute closed syncmer positions from the definition, chaining word hashes as Spark does."""

    def hash_smer(smer):
        state = 42
        for word in smer:
            state = xxhash.xxh64_intdigest(word, state)
        return state - (state >> 63 << 64)

    words = (text or "").encode().split()
    padded = [b""] * (k - 1) + words + [b""] * (k - 1) if words else []
    smer_hashes = [hash_smer(padded[i : i + s]) for i in range(len(padded) - s + 1)]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)]
    return [
        i - k + 1
        for i, hashes in enumerate(windows)
        if min(hashes) in (hashes[0], hashes[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (8, 1), (2, 1)])
def test_fingerprint_positions_match_closed_syncmer_definition(spark, k, s):
    texts = [
        None,
        "",
        " \n",
        "one",
        "la " * 30,
        generate_prose(1, 300),
        generate_prose(2, 50_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id at all")]
    actual = fingerprint_documents(documents(spark, rows), Syncmers(k, s))
    expected = [(doc_id, closed_syncmer_positions(text, k, s)) for doc_id, text in rows]
    assert collect_sorted_rows(
        actual.select("doc_id", "fingerprint.position")
    ) == sorted(expected, key=repr)


def test_jaccard_similarity_reflects_text_overlap(spark):
    base = generate_prose(1, 2000).split()
    other = generate_prose(2, 2000).split()
    min_guaranteed_match = other[:50] + base[100:107] + other[50:100]
    pairs = [
        (base, base),
        (base, base[:1500] + other[:500]),
        (base, other),
        ([], []),
        ([], base),
    ]
    pairs.append((base, min_guaranteed_match))
    pairs_df = spark.createDataFrame(
        [(" ".join(a), "\n".join(b)) for a, b in pairs], ["a", "b"]
    )
    left = Syncmers().fingerprint("a")
    right = Syncmers().fingerprint("b")
    result_df = pairs_df.select(
        jaccard_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    )
    scores, exact_matches = zip(*result_df.collect())
    assert scores[:5] == (1, pytest.approx(0.6, abs=0.03), 0, 1, 0)
    assert scores[5] > 0
    assert exact_matches == (True, False, False, True, False, False)


def test_moved_passages_are_located_in_both_documents(spark):
    first = generate_prose("first", 100)
    second = generate_prose("second", 60)
    left = f"{generate_prose(1, 30)} {first} {generate_prose(2, 20)} {second} {generate_prose(3, 10)}"
    right = f"{generate_prose(4, 5)} {second} {generate_prose(5, 200)} {first} {generate_prose(6, 10)}"
    fingerprints = fingerprint_documents(
        documents(spark, [(1, left), (1, left), (2, right), (3, None)])
    )
    pairs = [(1, 2), (1, 2), (1, 3), (1, 99), (None, 2)]
    passages_df = find_shared_passages(
        spark.createDataFrame(pairs, "left_id long, right_id long"), fingerprints
    )
    passages = passages_df.orderBy("left_start").collect()
    assert [p.right_start - p.left_start for p in passages] == [265 - 30, 5 - 150]
    for passage, (start, num_words) in zip(passages, [(30, 100), (150, 60)]):
        assert start <= passage.left_start <= start + 2
        assert num_words - 4 <= passage.words <= num_words


def test_empty_input_returns_no_rows(spark):
    fingerprints = fingerprint_documents(documents(spark, []))
    assert fingerprints.select(format_fingerprint(col("fingerprint"))).isEmpty()
