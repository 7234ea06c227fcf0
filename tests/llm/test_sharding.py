"""Test stratified sharding: balanced sizes, consistent source proportions and slot ordering."""

import zlib

import pyarrow.parquet as pq
import pytest

from gaugecast.llm.queries import SHARDS, shard_assignment
from gaugecast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, collect_sorted_rows


def assert_stratified(df, num_shards):
    """Assert fractional-rank ordering, balanced shard sizes and per-shard source proportions."""
    df = df.fillna({"source": "~ sorts last"})
    counts = df.source.value_counts().items()
    fractional_ranks = sorted(
        ((rank + 0.5) / n, source) for source, n in counts for rank in range(n)
    )
    assert df.sort_values(["shard", "slot"]).source.tolist() == [
        name for _, name in fractional_ranks
    ]
    sizes = df.groupby("shard").size()
    assert (
        sizes.index.tolist() == list(range(num_shards))
        and sizes.max() - sizes.min() <= 1
    )
    proportions = df.source.value_counts(normalize=True)
    for _, shard in df.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        deviations = (
            shard.source.value_counts()
            .sub(proportions * len(shard), fill_value=0)
            .abs()
        )
        assert (deviations - proportions * len(proportions) <= 1).all()


def test_sample_documents_are_stratified(spark, sample_tables):
    assert_stratified(
        shard_assignment(spark, sample_tables / "sf0.1").toPandas(), SHARDS
    )


@pytest.mark.usefixtures("as_if_large")
def test_order_depends_on_seed_not_partitioning(spark):
    sources = ["hot"] * 700 + ["warm"] * 200 + [None] * 96 + [""] * 7
    docs = documents(
        spark, [(n, f"text {n}", source) for n, source in enumerate(sources)]
    )
    assignments = assign_shards(docs, 7)
    assert_stratified(assignments.toPandas(), 7)
    assert collect_sorted_rows(
        assign_shards(docs.repartition(3), 7)
    ) == collect_sorted_rows(assignments)
    assert collect_sorted_rows(assign_shards(docs, 7, seed=1)) != collect_sorted_rows(
        assignments
    )


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    rows = [(1, None, "a"), (2, "", "a"), *[(3, "é", None)] * 2, (3, "other", None)]
    rows += [(None, "no id", "b"), (4, "x" * 2_000_000, "b")]
    docs, written = documents(spark, rows), []
    assignments = assign_shards(docs, 2)
    expected = [
        (doc_id, len(b := (text or "").encode()), zlib.crc32(b))
        for doc_id, text, _ in rows
    ]
    assert collect_sorted_rows(
        assignments.select("doc_id", "n_bytes", "text_crc32")
    ) == sorted(expected, key=repr)

    write_shards(docs, assignments, str(tmp_path / "shards"))
    for shard, size in enumerate([4, 3]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(size))
        written += [(row["doc_id"], row["text"], row["source"]) for row in shard_rows]
    assert sorted(written, key=repr) == sorted(rows, key=repr)


def test_checksum_collision_with_null_ids_writes_both_texts(spark, tmp_path):
    assert zlib.crc32(b"buckeroo") == zlib.crc32(b"plumless")
    docs = documents(spark, [(None, "buckeroo", "a"), (None, "plumless", "a")])
    write_shards(docs, assign_shards(docs, 1), str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards")["text"].to_pylist()
    assert sorted(written) == ["buckeroo", "plumless"]


@pytest.mark.parametrize(("count", "places"), [(0, []), (2, [(0, 0), (2, 0)])])
def test_fewer_rows_than_shards(spark, count, places):
    assignments = assign_shards(
        documents(spark, [(n, "text", "a") for n in range(count)]), 4
    )
    assert collect_sorted_rows(assignments.select("shard", "slot")) == places
