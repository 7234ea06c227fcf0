"""Feature extraction for the content and metadata views used by the quality classifiers."""

import string
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from gaugecast.llm.texts import map_texts, split_batches, encode_utf8

VIEWS = ("content", "metadata")

# Each character group's fraction of the text is a feature. All other bytes form one more group.
_CHARACTER_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    ":;-'\"()",
    "#$%&*^~`",
    "|\\<>[]{}",
    "+/=@_",
)
_CHARACTER_GROUP_BY_BYTE = np.full(256, len(_CHARACTER_GROUPS))
for _index, _group in enumerate(_CHARACTER_GROUPS):
    _CHARACTER_GROUP_BY_BYTE[list(_group.encode())] = _index

# Sources and languages are hashed into this many one-hot buckets, regardless of cardinality.
_ONE_HOT_SIZES = {"source": 32, "lang": 8}


def extract_feature_views(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, a `has_words` flag and two feature arrays for each row.

    `content` holds character group frequencies and word and line repetition rates over the whole
    text. `metadata` uses none of these. It encodes the page's `source` and `lang`, if those columns
    exist, and its length in bytes, words and lines.
    """
    bucket_cols = [
        pmod(F.hash(name if name in docs.columns else lit("")), lit(width)).alias(name)
        for name, width in _ONE_HOT_SIZES.items()
    ]
    feature_schema = "has_words boolean, content array<float>, metadata array<float>"
    schema = f"{docs.select('doc_id').schema.toDDL()}, {feature_schema}"
    return map_texts(
        docs.select("doc_id", encode_utf8("text").alias("text"), *bucket_cols),
        _featurize_batches,
        schema,
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        content, counts = map(
            np.array, zip(*map(_extract_content_features, batch["text"].to_pylist()))
        )
        n_bytes, n_words, n_lines = np.maximum(counts, 1).T
        length_features = np.log(
            np.column_stack([n_bytes, n_lines, n_bytes / n_words, n_words / n_lines])
        )
        one_hot_features = [
            np.eye(width)[batch[name].to_numpy()]
            for name, width in _ONE_HOT_SIZES.items()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "has_words": counts[:, 1] > 0,
                "content": _to_list_array(content),
                "metadata": _to_list_array(
                    np.hstack([length_features, length_features**2, *one_hot_features])
                ),
            }
        )


def _extract_content_features(text: bytes) -> tuple[np.ndarray, tuple[int, int, int]]:
    """Return a text's content features and its byte, word and line counts."""
    words = text.lower().split()
    lines = text.splitlines()
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_counts = Counter(words)
    repetition_counts = [
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(eq, words, words[1:])),
        max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))),
    ]
    # Smooth the denominators to avoid extreme ratios for very short texts.
    ratios = [
        *np.bincount(_CHARACTER_GROUP_BY_BYTE, byte_counts) / (len(text) + 20),
        *(count / (len(words) + 5) for count in repetition_counts),
        (len(lines) - len(set(lines))) / (len(lines) + 1),
    ]
    return np.array(ratios), (len(text), len(words), len(lines))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())
