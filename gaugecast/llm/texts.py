"""Text column expressions, and helpers for passing texts to Python in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def map_texts(docs: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow` to rows that contain whole documents.

    Spark's default batch size suits short rows, and both the JVM and the Python worker hold
    several copies of each batch. Sets a smaller size on the session unless one is configured.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return docs.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `target_size` bytes or list elements of `column`.

    This bounds Python's working memory, which is many times the size of its input. Rows are never
    split, even if they exceed the target size.
    """
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        chunk_ids = (
            np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
            // target_size
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
