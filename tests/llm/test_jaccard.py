"""Test the prefix-tree join and connected components against an all-pairs comparison."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.llm import partitioning
from gaugecast.llm.blocked_tree import BlockedTree
from gaugecast.llm.components import find_connected_components
from gaugecast.llm.jaccard import jaccard_groups, jaccard_join, shingle_hashes
from gaugecast.llm.prefix_tree import similarity_join_block
from gaugecast.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from gaugecast.sinks.scratch import materialize
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    generate_prose,
    collect_sorted_rows,
    apply_random_edits,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_neighbours(sets, threshold):
    return [
        [
            j
            for j, b in enumerate(sets)
            if j != i and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]


def find_connected_component(neighbours, start):
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(neighbours[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def brute_force_clusters(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    neighbours = find_neighbours(sets, Fraction(str(threshold)))
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        ids = {rows[j][0] for j in find_connected_component(neighbours, i)} - {None}
        expected.append(
            (doc_id, len(sets[i]), min(ids, default=None), len(neighbours[i]))
        )
    return sorted(expected, key=repr)


def extract_groups(expected):
    return sorted((row[:-1] for row in expected), key=repr)


@pytest.fixture
def visit_counts(monkeypatch):
    """Record the number of cross-block visits passed to each tree traversal."""
    counts, original_walk = [], BlockedTree._walk

    def walk_spy(tree, visits, at_home):
        counts.append(visits.count())
        return original_walk(tree, visits, at_home)

    monkeypatch.setattr(BlockedTree, "_walk", walk_spy)
    return counts


def test_sample_documents_match_reference_sql(spark, sample_tables):
    folder = sample_tables / "sf0.01"
    expected = run_sql(folder, NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(near_duplicate_groups(spark, folder), expected)


def test_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(23)]
    long_text = generate_prose(1, 150_000)
    rows = [
        *enumerate(
            [None, "", " \t\n", "one", "ONE ", "one two", "É", "é", "a b", "a b"]
        ),
        # 17 of 20 shingles is exactly the threshold. 16 of 20 is below it, but links transitively.
        *((20 + n, " ".join(words[:count])) for n, count in enumerate([23, 20, 19])),
        *[(30, generate_prose(2, 40))] * 2,
        (30, generate_prose(3, 40)),
        (None, generate_prose(3, 40) + " more"),
        (None, generate_prose(4, 40)),
        (41, long_text),
        (40, apply_random_edits(long_text, 500, 1)),
    ]
    docs = documents(spark, rows)
    expected = brute_force_clusters(rows, 4, 0.85)
    assert collect_sorted_rows(jaccard_join(docs, 4, 0.85)) == expected
    assert collect_sorted_rows(jaccard_groups(docs, 4, 0.85)) == extract_groups(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_spanning_many_blocks_keep_all_edges(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
    passage = generate_prose("passage", 60)
    texts = [generate_prose("drifting", 80)]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 1, step))
    texts += [
        apply_random_edits(generate_prose("crowd", 90), n % 4, n) for n in range(120)
    ]
    texts += [f"{passage} {generate_prose(n, n % 20)}" for n in range(80)]
    texts += [generate_prose("copy", 30)] * 100
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    joined = jaccard_join(documents(spark, rows), block_shingles=600)
    assert collect_sorted_rows(joined) == brute_force_clusters(rows, 5, 0.8)


def test_groups_are_complete_without_a_connecting_hub(spark, visit_counts):
    # Short texts from a small vocabulary share rare shingles, forming many small groups and chains.
    rng = random.Random(5)
    texts = [
        " ".join(map(str, rng.sample(range(14), rng.randint(4, 7)))) for _ in range(200)
    ]
    rows = list(enumerate(texts))
    groups = jaccard_groups(documents(spark, rows), 1, 0.75, block_shingles=40)
    assert collect_sorted_rows(groups) == extract_groups(
        brute_force_clusters(rows, 1, 0.75)
    )
    assert len(visit_counts) == 2


def test_grouping_edited_copies_takes_fewer_visits_than_rows(spark, visit_counts):
    # Each edited text is similar to the original, but to few of the others.
    original = generate_prose("original", 100)
    rows = list(
        enumerate(
            [*(apply_random_edits(original, 2, n) for n in range(1_000)), original]
        )
    )
    groups = jaccard_groups(documents(spark, rows), block_shingles=2_000)
    assert collect_sorted_rows(groups.select("component_id").distinct()) == [(0,)]
    assert sum(visit_counts) < len(rows)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 3), Fraction(7, 10), Fraction(1)]),
)
def test_prefix_tree_join_matches_brute_force(sets, threshold):
    rows = [
        {
            "node": n,
            "size": len(s),
            "copies": 1,
            "stored": True,
            "probe": True,
            "tokens": sorted(s),
        }
        for n, s in enumerate(sets)
    ]
    neighbours = find_neighbours(sets, threshold)
    assert similarity_join_block(pa.Table.from_pylist(rows), threshold).to_pylist() == [
        {
            "node": n,
            "root": min(find_connected_component(neighbours, n)),
            "links": len(adjacent),
        }
        for n, adjacent in enumerate(neighbours)
        if adjacent
    ]


@given(st.lists(st.sampled_from("abc"), max_size=60), st.integers(1, 5))
def test_different_shingles_have_different_hashes(words, width):
    text = " ".join(words)
    assert len(shingle_hashes(text.encode(), width)) == len(shingles(text, width))


def test_long_chain_and_hub_nodes_map_to_component_minimum(spark):
    chain = random.Random(1).sample(range(64), 64)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(500, spoke) for spoke in range(100, 200)]
    roots = find_connected_components(
        spark.createDataFrame(edges, "node long, root long"), materialize
    )
    expected = dict.fromkeys(range(1, 64), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert sorted(roots.collect()) == sorted(expected.items())


@pytest.mark.parametrize("join", [jaccard_join, jaccard_groups])
def test_empty_input(spark, join):
    assert join(documents(spark, [])).isEmpty()
