"""Test encoding against the SentencePiece library and decoding with round trips."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from gaugecast.llm import tokenization
from gaugecast.llm.pieces import Segmenter, load_piece_model
from gaugecast.llm.queries import tokenized_documents
from gaugecast.llm.tokenization import decode_ids, encode_texts
from gaugecast.sources.tables import read_table
from tests.helpers import collect_by_key
from tests.llm.corpus import documents, generate_prose, collect_sorted_rows, table

TEXTS = [
    "",
    " ",
    "Hello  world,\n\n\tindented" + " " * 37 + "and trailing ",
    "<s> is not special here </s> <unk> <0x41>",
    "naïve 漢字 🙂 \U000e0001 \x00",
    "a" * 5000,
    generate_prose(1, 3000),
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


def test_sample_document_token_ids_match_sentencepiece(spark, sample_tables, library):
    folder = sample_tables / "sf0.01"
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    rows = tokenized_documents(spark, folder).toArrow().to_pylist()
    assert {row["doc_id"]: row["decoded_text"] for row in rows} == texts
    for row in rows:
        assert row["token_ids"] == library.encode(texts[row["doc_id"]])
        assert row["n_tokens"] == len(row["token_ids"])


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        *enumerate(TEXTS),
        (2, TEXTS[2]),
        (None, "no id"),
        (9, None),
        (10, generate_prose(2, 400_000)),
    ]
    decoded = decode_ids(encode_texts(documents(spark, rows), model), model)
    expected = [
        (doc_id, None if text is None else library.encode(text), text)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(decoded) == sorted(expected, key=repr)


@settings(deadline=None)
@given(st.sets(st.text("aehilnrst.0é漢\U000e0001", max_size=12), max_size=40))
def test_shared_prefixes_do_not_affect_segmentation(segmenter, library, words):
    for word, ids in segmenter.segment(f" {word}" for word in words if word):
        assert ids == library.encode(word[1:])


def test_shared_prefix_is_computed_once(model):
    segmenter, calls = Segmenter(model), []
    original_extend = segmenter._extend_by_merges
    segmenter._extend_by_merges = lambda *args: calls.append(1) or original_extend(
        *args
    )
    list(segmenter.segment(["rivers", "river", "rivet", "rain"]))
    assert len(calls) == len("rivers") + len("t") + len("ain")


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_most_likely_segmentation(
    spark, model, tmp_path, byte_fallback
):
    proto = ModelProto.FromString(model.serialized)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    for rank, piece in enumerate(proto.pieces):
        # Multiples of 1/64 add up exactly in single and in double precision.
        piece.score = -round(64 * math.log(rank + 2)) / 64
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram = load_piece_model(tmp_path / "unigram.model")
    tokenizer = SentencePieceProcessor(model_proto=unigram.serialized)
    encoded = dict(encode_texts(documents(spark, enumerate(TEXTS)), unigram).collect())
    assert encoded == dict(enumerate(tokenizer.encode(TEXTS)))


def test_word_cache_eviction_preserves_token_ids(spark, model, library, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_WORDS", 100)
    texts = [None, "", *(generate_prose(n, 150_000) for n in range(3))]
    encoded = encode_texts(
        documents(spark, enumerate(texts)).coalesce(1), model
    ).toArrow()
    assert encoded["token_ids"].to_pylist() == [None, *library.encode(texts[1:])]


def test_decodes_control_and_invalid_token_ids(spark, model, library):
    lead_byte_id = model.byte_ids[0xE6]
    id_lists = [
        [1, *library.encode("Hi"), 2],
        [-5, None, 10**6],
        [lead_byte_id],
        [],
        None,
    ]
    schema = pa.schema({"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())})
    decoded = collect_by_key(
        decode_ids(table(spark, schema, enumerate(id_lists)), model), "doc_id"
    )
    assert [decoded[n].text for n in range(5)] == ["Hi", " ⁇ " * 3, "�", "", None]


def test_empty_input(spark, model):
    assert decode_ids(encode_texts(documents(spark, []), model), model).isEmpty()
