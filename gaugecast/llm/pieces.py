"""SentencePiece model loading, and word segmentation by prefix-sharing Viterbi search."""

import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import inf
from pathlib import Path

from sentencepiece import sentencepiece_model_pb2 as model_format

# SentencePiece's replacement for a space, which marks the start of a word.
WORD_BOUNDARY_MARKER = "▁"

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Limit the model size because the vocabulary is serialized to every task.
MAX_MODEL_BYTES = 32 << 20

# A unigram model scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Sentinel id for the start of a word or an out-of-vocabulary character.
_NO_PIECE = -1

_MAX_CACHE_ENTRIES = 170_000

_Piece = model_format.ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """The parts of a SentencePiece model needed for encoding and decoding.

    `pieces`, `scores` and `surfaces` are indexed by token id. In `pieces`, the word boundary marker
    is replaced with a space, and special and byte pieces are empty strings.
    """

    serialized: bytes
    is_bpe: bool
    pieces: list[str]
    scores: array
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    adds_mark: bool


def load_piece_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a unigram or BPE model. Defaults to `DEFAULT_MODEL_FILE` in `$TOKENIZER_DIR`."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} has more than {MAX_MODEL_BYTES} bytes")
    serialized = path.read_bytes()
    model = model_format.ModelProto.FromString(serialized)
    spec = model.trainer_spec
    pieces = [
        p.piece.replace(WORD_BOUNDARY_MARKER, " ") if p.type == _Piece.NORMAL else ""
        for p in model.pieces
    ]
    if spec.model_type not in (spec.UNIGRAM, spec.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    if any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError("Pieces that span several words are not supported")
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
    ):
        raise ValueError("User-defined and unused pieces are not supported")
    return PieceModel(
        serialized=serialized,
        is_bpe=spec.model_type == spec.BPE,
        pieces=pieces,
        scores=array("d", (piece.score for piece in model.pieces)),
        byte_ids=[
            index for index, p in enumerate(model.pieces) if p.type == _Piece.BYTE
        ],
        unknown_id=spec.unk_id,
        surfaces=[_decode_piece(piece, spec.unk_surface) for piece in model.pieces],
        adds_mark=model.normalizer_spec.add_dummy_prefix,
    )


def _decode_piece(piece, unknown_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: unknown_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(WORD_BOUNDARY_MARKER, " ")
    ).encode()


class Segmenter:
    """Segments words into pieces by Viterbi search, processing each shared prefix only once.

    With a unigram model, a path's score is the sum of its pieces' log probabilities. With a BPE
    model, a transition between two pieces scores 0 if applying the merges to their characters
    reproduces exactly those pieces, and negative infinity otherwise. The only path with a finite
    score is then the BPE segmentation (Berglund and van der Merwe, 2023). In both cases, the best
    path to a position depends only on the preceding characters.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._ids = {piece: index for index, piece in enumerate(model.pieces) if piece}
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(len(piece))
        }
        self._unknown_score = min(model.scores[index] for index in self._ids.values())
        self._unknown_score -= _UNKNOWN_PENALTY
        self._moves: dict[str, tuple] = {}
        self._allowed_steps: dict[int, bool] = {}

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield `(word, token_ids)` for each of the given distinct words.

        Iterating in sorted order is a depth-first traversal of the words' trie. `lattice` holds the
        path from the root; for each word it is truncated to the shared prefix and then extended.
        Each entry stores the best score, the length and id of the last piece, and the longest
        suffix so far that is a prefix of a longer piece.
        """
        extend = (
            self._extend_by_merges if self._model.is_bpe else self._extend_by_likelihood
        )
        lattice = [(0.0, 0, _NO_PIECE, "")]
        prev_word = ""
        transitions = self._moves
        for word in sorted(words):
            depth = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                depth += 1
            del lattice[depth + 1 :]
            for character in word[depth:]:
                tail = lattice[-1][3] + character
                lattice.append(
                    extend(lattice, *(transitions.get(tail) or self._move(tail)))
                )
            yield word, self._trace_back(word, lattice)
            prev_word = word

    def _move(self, tail: str) -> tuple[list[tuple[int, int]], str]:
        """Compute and cache the transition for `tail`.

        Returns the `(length, id)` of each piece that `tail` ends with, longest first, and the
        longest suffix that is a prefix of a longer piece.
        """
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        candidates = [
            (len(piece), self._ids[piece])
            for piece in suffixes[:-2]
            if piece in self._ids
        ]
        candidates.append((1, self._ids.get(tail[-1], _NO_PIECE)))
        partial_match = next(
            suffix for suffix in suffixes if suffix in self._beginnings
        )
        return _cache_put(self._moves, tail, (candidates, partial_match))

    def _extend_by_likelihood(
        self, lattice: list, candidates: list, partial_match: str
    ) -> tuple:
        best = (-inf,)
        for length, piece_id in candidates:
            piece_score = (
                self._unknown_score
                if piece_id == _NO_PIECE
                else self._model.scores[piece_id]
            )
            if lattice[-length][0] + piece_score > best[0]:
                best = (
                    lattice[-length][0] + piece_score,
                    length,
                    piece_id,
                    partial_match,
                )
        return best

    def _extend_by_merges(
        self, lattice: list, candidates: list, partial_match: str
    ) -> tuple:
        for length, piece_id in candidates:
            if length == 1:
                break
            pair_key = lattice[-length][2] << 24 | piece_id
            allowed = self._allowed_steps.get(pair_key)
            if allowed is None:
                allowed = self._survives_merging(lattice[-length][2], piece_id)
                _cache_put(self._allowed_steps, pair_key, allowed)
            if allowed:
                break
        return 0.0, length, piece_id, partial_match

    def _survives_merging(self, left_id: int, right_id: int) -> bool:
        pieces = self._model.pieces
        scores = self._model.scores
        get_id = self._ids.get

        def score_merge(index: int) -> float:
            merged_id = get_id(symbols[index] + symbols[index + 1])
            return -inf if merged_id is None else scores[merged_id]

        symbols = list(
            pieces[right_id]
            if left_id == _NO_PIECE
            else pieces[left_id] + pieces[right_id]
        )
        merge_scores = list(map(score_merge, range(len(symbols) - 1)))
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = score_merge(index - 1)
            if index < len(merge_scores):
                merge_scores[index] = score_merge(index)
        return symbols[-1] == pieces[right_id]

    def _trace_back(self, word: str, lattice: list) -> list[int]:
        model, ids, end = self._model, [], len(word)
        while end:
            _, length, piece_id, _ = lattice[end]
            end -= length
            if piece_id != _NO_PIECE:
                ids.append(piece_id)
            elif model.byte_ids:
                ids.extend(
                    model.byte_ids[byte] for byte in reversed(word[end].encode())
                )
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
        return ids[::-1]


def _cache_put(cache: dict, key, value):
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
    return value
