"""SentencePiece encoding and decoding for DataFrames. Neither requires a shuffle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from gaugecast.llm.pieces import WORD_BOUNDARY_MARKER, PieceModel, Segmenter
from gaugecast.llm.texts import map_texts, split_batches

# Above this size a task evicts the newer half of its word cache, since those words are rarer.
_MAX_REMEMBERED_WORDS = 400_000


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode the `text` of each row with SentencePiece, returning `doc_id` and `token_ids`.

    Texts are normalised using the model's rules and split into words with boundary markers. The
    distinct words missing from the task's cache are sorted into a trie and segmented in one
    depth-first Viterbi pass; each text's ids are the concatenated ids of its words. No BOS or EOS
    token is added, and special token names are treated as ordinary text.

    A null text gives null ids and an empty text gives an empty array. Each row is encoded
    independently, regardless of its id or length. Ties between equally likely paths go to the one
    with the longer last piece.
    """
    texts = docs.select("doc_id", col("text").cast("binary"))
    schema = f"{texts.drop('text').schema.toDDL()}, token_ids array<int>"
    return map_texts(texts, partial(_encode_batches, model), schema)


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row of `encoded`, returning `doc_id`, `token_ids` and the decoded `text`.

    The round trip is lossless if the model has byte fallback and no normalisation rules, except
    that the word boundary marker U+2581 decodes to a space. A null id array gives a null text.
    Control tokens are dropped, a null or out-of-range id is treated as unknown, and invalid UTF-8
    bytes become U+FFFD.
    """
    ids = encoded.select("doc_id", col("token_ids").cast("array<int>"))
    return map_texts(
        ids, partial(_decode_batches, model), f"{ids.schema.toDDL()}, text string"
    )


def _encode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
    boundary_table = _build_word_boundary_table(model)
    segmenter = Segmenter(model)
    marker = WORD_BOUNDARY_MARKER.encode()
    schema = pa.schema({"word": pa.large_string(), "ids": pa.list_(pa.int32())})
    cache = pa.RecordBatch.from_pylist([], schema)
    for batch in split_batches(batches, "text"):
        texts = batch["text"].fill_null(b"").to_pylist()
        words, word_offsets = _split_words(
            [normalize(text).replace(marker, b" ") for text in texts], boundary_table
        )
        words = words.dictionary_encode()
        # Probe with the cached words so the hash table only has to hold this batch's words.
        cache_hits = cache.filter(pc.is_in(cache["word"], words.dictionary))
        cache_misses = words.dictionary.filter(
            pc.invert(pc.is_in(words.dictionary, cache_hits["word"]))
        )
        ids_by_word = dict(segmenter.segment(cache_misses.to_pylist()))
        new_entries = pa.record_batch(
            [list(ids_by_word), list(ids_by_word.values())], schema
        )
        if len(cache) > _MAX_REMEMBERED_WORDS:
            cache = cache[: _MAX_REMEMBERED_WORDS // 2]
        cache = pa.concat_batches([cache, new_entries])
        lookup = pa.concat_batches([cache_hits, new_entries])

        ids = lookup["ids"].take(
            pc.index_in(words.dictionary, lookup["word"]).take(words.indices)
        )
        token_offsets = pa.array(ids.offsets.to_numpy()[word_offsets])
        token_ids = pa.ListArray.from_arrays(
            token_offsets, ids.values, mask=batch["text"].is_null()
        )
        yield batch.drop_columns("text").append_column("token_ids", token_ids)
        pa.default_memory_pool().release_unused()


def _build_word_boundary_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of whether a word boundary falls between two consecutive bytes.

    Words start at boundary markers. Also splitting at digits, punctuation and line breaks that no
    piece spans leaves fewer distinct words to segment. This requires byte fallback, since a run of
    unknown characters could otherwise span such a boundary.
    """
    boundary_table = np.zeros((256, 256), bool)
    non_alpha_bytes = [byte for byte in range(128) if not chr(byte).isalpha()]
    boundary_table[:, non_alpha_bytes if model.byte_ids else ord(" ")] = True
    for piece in map(str.encode, model.pieces):
        for first, second in zip(piece, piece[1:]):
            boundary_table[first, second] = False
    return boundary_table


def _split_words(
    texts: list[bytes], boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word offsets that delimit each text."""
    concatenated = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(concatenated, np.uint8)
    is_boundary = np.zeros(len(concatenated) + 1, bool)
    is_boundary[1:-1] = boundary_table[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(offsets), pa.py_buffer(concatenated)
    words = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    return words, np.searchsorted(offsets, text_offsets)


def _decode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    surfaces = pa.array(model.surfaces, pa.binary())
    has_surface = np.array([bool(surface) for surface in model.surfaces])
    for batch in split_batches(batches, "token_ids", 1 << 18):
        id_lists = batch["token_ids"]
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, model.unknown_id)
        row_offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        non_empty_indices = np.flatnonzero(has_surface[ids])
        ids = ids[non_empty_indices]
        offsets = np.searchsorted(non_empty_indices, row_offsets).astype(np.int32)
        pieces = pa.ListArray.from_arrays(
            offsets, surfaces.take(ids), mask=id_lists.is_null()
        )
        texts = []
        for raw, start in zip(pc.binary_join(pieces, b"").to_pylist(), offsets):
            # Strip the dummy prefix space that encoding added before the first word.
            if raw and model.adds_mark and model.pieces[ids[start]].startswith(" "):
                raw = raw[1:]
            texts.append(None if raw is None else raw.decode(errors="replace"))
        yield batch.append_column("text", pa.array(texts, pa.string()))
