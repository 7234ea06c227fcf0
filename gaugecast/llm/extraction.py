"""Main text extraction from web pages using a graphical model over their DOM trees."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, xxhash64

from gaugecast.llm.dom import Forest, group_nodes_by_depth, parse_pages, subtree_sums
from gaugecast.llm.texts import map_texts, split_batches, encode_utf8
from gaugecast.llm.tree_model import BOILERPLATE, CONTENT, MIXED, ContentModel, Trees

_NODES_SCHEMA = "up long, depth long, is_text boolean, state long, features binary"


def fit_content_model(
    labelled: DataFrame,
    max_pages: int = 1_000,
    max_page_bytes: int = 1 << 20,
    steps: int = 120,
    penalty: float = 1e-3,
    seed: int = 0,
) -> ContentModel:
    """Fit a content model on pages (`html`) labelled with their `main_text`, one block per line.

    Training uses a seeded sample of at most `max_pages` pages, each no larger than
    `max_page_bytes`. A text node is labelled as content if it matches a line of `main_text`. Rows
    with a null in either column are dropped. Raises ValueError if no rows remain.
    """
    sample = (
        labelled.select("html", "main_text")
        .dropna()
        .filter(octet_length("html") <= max_page_bytes)
        .orderBy(xxhash64(lit(seed), "html", "main_text"))
        .limit(max_pages)
    )
    nodes = (
        sample.withColumn("html", encode_utf8("html"))
        .mapInArrow(_label_nodes, _NODES_SCHEMA)
        .toArrow()
    )
    if not len(nodes):
        raise ValueError("There are no labelled pages to learn from")
    features = np.frombuffer(b"".join(nodes["features"].to_pylist()), np.float32)
    trees = Trees(
        parents=np.arange(len(nodes)) - nodes["up"].to_numpy(),
        levels=group_nodes_by_depth(nodes["depth"].to_numpy()),
        is_text=nodes["is_text"].to_numpy(),
        features=features.reshape(len(nodes), -1),
    )
    return ContentModel.fit(trees, nodes["state"].to_numpy(), steps, penalty)


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Return the `page_id`, `url` and main `text` for each row of `pages`, without a shuffle.

    A text block is kept if its marginal probability of being content is at least `threshold`.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; `<br>` ends a block. Scripts, styles, hidden elements and form
    controls are always excluded. Pages are never truncated, and malformed markup is parsed on a
    best-effort basis. Null or empty HTML gives empty text. Rows are processed independently, so
    duplicate rows and null ids or URLs pass through.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            forest, trees = _parse_batch(batch)
            blocks_by_page = [[] for _ in range(len(batch))]
            is_content = trees.is_text & (model.content_marginals(trees) >= threshold)
            for node in np.flatnonzero(is_content):
                blocks_by_page[forest.pages[node]].append(forest.texts[node])
            texts = pa.array(map("\n".join, blocks_by_page), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    encoded = pages.select("page_id", "url", encode_utf8("html").alias("html"))
    return map_texts(
        encoded, extract_batches, f"{encoded.drop('html').schema.toDDL()}, text string"
    )


def _parse_batch(batch: pa.RecordBatch) -> tuple[Forest, Trees]:
    forest = parse_pages(
        [html.decode(errors="replace") for html in batch["html"].to_pylist()]
    )
    is_text = np.array([bool(text) for text in forest.texts])
    return forest, Trees(forest.parents, forest.levels, is_text, forest.features)


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per node with its ground-truth state; `up` is the offset back to its parent."""
    for batch in split_batches(batches, "html"):
        forest, trees = _parse_batch(batch)
        main_lines = [
            {" ".join(line.split()) for line in main_text.split("\n")}
            for main_text in batch["main_text"].to_pylist()
        ]
        in_main_text = np.array(
            [text in main_lines[page] for page, text in zip(forest.pages, forest.texts)]
        )
        leaf_labels = np.column_stack(
            [trees.is_text & in_main_text, trees.is_text & ~in_main_text]
        )
        n_content, n_boilerplate = subtree_sums(
            leaf_labels, trees.parents, trees.levels
        ).T
        depths = np.zeros(len(leaf_labels), np.int64)
        for depth, level in enumerate(trees.levels):
            depths[level] = depth
        yield pa.record_batch(
            {
                "up": np.arange(len(leaf_labels)) - trees.parents,
                "depth": depths,
                "is_text": trees.is_text,
                "state": np.select(
                    [n_content == 0, n_boilerplate == 0], [BOILERPLATE, CONTENT], MIXED
                ),
                "features": [row.tobytes() for row in trees.features],
            }
        )
