"""A SentencePiece vocabulary as arrays, and the Viterbi step that encoding and counting share.

For a unigram model the best path through a word is the one with the highest sum of piece scores. A merge (BPE)
model defines its result by merging instead, but that result is also a path: the only one on which no two
neighbouring pieces would be regrouped by a merge (Berglund and van der Merwe, 2023). Such pairs are scored minus
infinity, so one search gives both kinds of model the ids that they were trained with.
"""

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from itertools import chain, pairwise
from math import inf
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from swathbook.llm.arrays import (
    HASH_MULTIPLIER,
    SortedKeys,
    binary_array,
    sizes_to_offsets,
    to_utf8_bytes,
    rolling_hashes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_PIECE = -1
# Longer words are too rare to advance in company, and a NumPy call for each of their characters would be slow.
LONG_WORD_THRESHOLD = 64

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1_000_003
_CHARACTER_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class MergeSteps:
    """How merges build each piece from its characters. A piece's steps begin at ``start[piece]``.

    A step has the ``first`` and ``last`` part so far and the ``score`` of the next merge, minus infinity at the end.
    """

    start: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """What tasks need of a model file.

    ``surfaces`` (decoded bytes), ``hashes``, ``lengths`` and ``scores`` are indexed by id. ``matchable`` lists the ids
    that text can match, by hash. ``joined_bytes[a, b]`` says whether some piece has byte ``b`` right after ``a``.
    """

    processor: SentencePieceProcessor
    surfaces: pa.Array
    hashes: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    matchable: np.ndarray
    byte_ids: np.ndarray
    joined_bytes: np.ndarray
    merges: MergeSteps | None


def load_model(path: str | None = None) -> PieceModel:
    """Read a unigram or BPE model with byte fallback; by default ``DEFAULT_MODEL`` in the folder ``TOKENIZER_DIR``.

    The file is needed only where the application starts. User-defined symbols get no special treatment.
    """
    return _parse_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


@lru_cache(maxsize=4)
def _parse_model(content: bytes) -> PieceModel:
    processor = SentencePieceProcessor(model_proto=content)
    ids = range(processor.get_piece_size())
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(
            "the model has no byte fallback, so it would lose the characters that it does not know"
        )

    texts = [processor.id_to_piece(piece).replace(SPACE_MARK, " ") for piece in ids]
    scores = [processor.get_score(piece) for piece in ids]
    special = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ordinary = {
        texts[piece]: piece
        for piece in ids
        if not any(is_kind(piece) for is_kind in special)
    }
    surfaces = [
        (
            texts[piece] if texts[piece] in ordinary else processor.decode([piece])
        ).encode()
        for piece in ids
    ]
    for byte, piece in enumerate(byte_ids):
        surfaces[piece] = bytes([byte])
    scores[processor.unk_id()] = min(scores) - _UNKNOWN_PENALTY

    joined_bytes = np.zeros((256, 256), bool)
    joined_bytes[:, 0x80:0xC0] = True
    for pair in {pair for text in ordinary for pair in pairwise(text.encode())}:
        joined_bytes[pair] = True

    matchable = np.array(list(ordinary.values()))
    merges = None
    if not _is_unigram(processor):
        merges = _build_merge_steps(texts, ordinary, scores, processor.unk_id())
        matchable = matchable[
            merges.first[merges.start[matchable + 1] - 1] == matchable
        ]
    hashes = np.array([_hash_text(text) for text in texts], np.uint64)
    return PieceModel(
        processor=processor,
        surfaces=pa.array(map(list, surfaces), pa.list_(pa.uint8())),
        hashes=hashes,
        lengths=np.array([len(text) for text in texts]),
        scores=np.array(scores),
        matchable=matchable[np.argsort(hashes[matchable])],
        byte_ids=np.array(byte_ids, np.int32),
        joined_bytes=joined_bytes,
        merges=merges,
    )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """The processor does not tell its kind, but only unigram models can list a second-best encoding."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _hash_text(text: str) -> int:
    return reduce(
        lambda value, character: (value + ord(character) + 1) * HASH_MULTIPLIER % 2**64,
        text,
        0,
    )


def _build_merge_steps(
    texts: list[str], ordinary: dict[str, int], scores: list[float], unknown: int
) -> MergeSteps:
    def steps(text: str) -> Iterator[tuple[int, int, float]]:
        parts = list(text) if text in ordinary else [text]
        while True:
            offers = [
                scores[ordinary[a + b]] if a + b in ordinary else -inf
                for a, b in pairwise(parts)
            ]
            best = max(offers, default=-inf)
            yield ordinary.get(parts[0], unknown), ordinary.get(
                parts[-1], unknown
            ), best
            if best == -inf:
                return
            at = offers.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    histories = [list(steps(text)) for text in texts]
    first, last, score = zip(*chain.from_iterable(histories))
    start = sizes_to_offsets([len(history) for history in histories])
    return MergeSteps(
        start,
        np.array(first, np.int32),
        np.array(last, np.int32),
        np.array(score, np.float32),
    )


class PreTokens(NamedTuple):
    """The pre-tokens of some texts: runs of characters that no piece reaches into or out of.

    Distinct word ``w`` is ``characters[offsets[w]:offsets[w + 1]]``, and text ``t`` consists of the words
    ``sequence[bounds[t]:bounds[t + 1]]``. ``data`` holds the characters as UTF-8.
    """

    data: np.ndarray
    characters: np.ndarray
    offsets: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    def long_words(self) -> Iterator[tuple[int, slice]]:
        """Each distinct word of more than ``LONG_WORD`` characters, with its place in ``characters``."""
        for word in np.flatnonzero(np.diff(self.offsets) > LONG_WORD_THRESHOLD):
            yield word, slice(self.offsets[word], self.offsets[word + 1])


def pretokenize(model: PieceModel, texts: pa.Array) -> PreTokens:
    """Normalise texts by the model's rules and cut them between any two bytes that no piece has side by side."""
    normal = [
        model.processor.normalize(text).replace(SPACE_MARK.encode(), b" ")
        for text in to_utf8_bytes(texts)
    ]
    text_offsets = sizes_to_offsets([len(text) for text in normal])
    data = np.frombuffer(b"".join(normal), np.uint8)
    is_cut = np.ones(len(data) + 1, bool)
    is_cut[1:-1] = ~model.joined_bytes[data[:-1], data[1:]]
    is_cut[text_offsets] = True
    cuts = np.flatnonzero(is_cut)

    words = binary_array(cuts, data).dictionary_encode()
    distinct = b"".join(words.dictionary.to_numpy(zero_copy_only=False))
    return PreTokens(
        data=np.frombuffer(distinct, np.uint8),
        characters=np.frombuffer(distinct.decode().encode("utf-32-le"), "<u4"),
        offsets=sizes_to_offsets(
            pc.utf8_length(words.dictionary.cast(pa.large_string())).to_numpy()
        ),
        sequence=words.indices.to_numpy(),
        bounds=np.searchsorted(cuts, text_offsets),
    )


def utf8_sizes(characters: np.ndarray) -> np.ndarray:
    """The number of bytes of each code point."""
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], characters, side="right")


class Frontier(NamedTuple):
    """Prefixes under way, one to a row. Columns are the places where the next piece may start, earliest first.

    Each has the hash of the text since then, and the forward score and last piece of the best path up to there.
    """

    hashes: np.ndarray
    scores: np.ndarray
    pieces: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Frontier":
        """Some of the prefixes, possibly several times."""
        return Frontier(*(table[rows] for table in self))


def init_frontier(count: int) -> Frontier:
    """The frontier before the first character."""
    return Frontier(
        np.zeros((count, 1), np.uint64),
        np.zeros((count, 1)),
        np.full((count, 1), NO_PIECE, np.int32),
    )


class Lattice:
    """Extends best paths, many at a time, by one character."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown = model.processor.unk_id()
        self._keys = SortedKeys(model.hashes[model.matchable])
        self._longest = int(model.lengths[model.matchable].max())
        self._shifts = np.uint64(HASH_MULTIPLIER) ** model.lengths.astype(np.uint64)
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

    def advance(
        self, frontier: Frontier, characters: np.ndarray
    ) -> tuple[Frontier, np.ndarray]:
        """Append a character to each prefix. Also returns the backpointers: the length of each best last piece.

        A character that is no piece becomes the unknown piece.
        """
        hashes = (frontier.hashes + (characters[:, None] + np.uint64(1))) * np.uint64(
            HASH_MULTIPLIER
        )
        count, width = hashes.shape
        pieces = np.full(hashes.size, NO_PIECE, np.int32)
        pieces[width - 1 :: width] = self._unknown
        found, places = self._keys.find(hashes.ravel())
        pieces[found] = self._model.matchable[places]

        edges = np.flatnonzero(pieces != NO_PIECE)
        if self._model.merges:
            edges = edges[
                self._may_follow(frontier.pieces.ravel()[edges], pieces[edges])
            ]
        totals = np.full(hashes.size, -inf)
        totals[edges] = (
            frontier.scores.ravel()[edges] + self._model.scores[pieces[edges]]
        )
        starts = totals.reshape(count, width).argmax(axis=1)
        best = np.arange(count) * width + starts

        kept = slice(int(width == self._longest), None)
        advanced = Frontier(
            np.column_stack([hashes[:, kept], np.zeros(count, np.uint64)]),
            np.column_stack([frontier.scores[:, kept], totals[best]]),
            np.column_stack([frontier.pieces[:, kept], pieces[best]]),
        )
        return advanced, width - starts

    def best_path(self, characters: np.ndarray) -> np.ndarray:
        """The same search for a single long word: for each character the piece that ends with it, if one does."""

        @cache
        def may_follow(left: int, right: int) -> bool:
            return (
                not self._model.merges
                or self._may_follow(np.array([left]), np.array([right]))[0]
            )

        scores = self._model.scores
        last_piece = np.empty(len(characters), np.int32)
        recent = deque([(0.0, NO_PIECE)], maxlen=self._longest)
        for end, endings in enumerate(self._endings(characters)):
            score, _, piece = max(
                (before + scores.item(piece), length, piece)
                for length, (piece, (before, previous)) in enumerate(
                    zip(endings, recent)
                )
                if piece != NO_PIECE and may_follow(previous, piece)
            )
            recent.appendleft((score, piece))
            last_piece[end] = piece

        chosen = np.full(len(characters), NO_PIECE, np.int32)
        end = len(characters) - 1
        while end >= 0:
            piece = chosen[end] = last_piece[end]
            end -= 1 if piece == self._unknown else self._model.lengths[piece]
        return chosen

    def _endings(self, characters: np.ndarray) -> Iterator[list[int]]:
        """For each character, the piece of every length from one that ends with it."""
        for start in range(0, len(characters), _CHARACTER_BATCH_SIZE):
            overlap = min(start, self._longest)
            values = characters[
                start - overlap : start + _CHARACTER_BATCH_SIZE
            ] + np.uint64(1)
            pieces = np.full((len(values), self._longest), NO_PIECE)
            pieces[:, 0] = self._unknown
            for further in range(self._longest):
                found, places = self._keys.find(rolling_hashes(values, further + 1))
                pieces[found + further, further] = self._model.matchable[places]
            yield from pieces[overlap:].tolist()

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of pieces as it is. Verdicts are remembered, as few pairs are common."""
        size = len(self._model.scores)
        pairs = (left + np.int64(1)) * size + right
        verdicts = self._verdicts[pairs % _PAIR_CACHE_SIZE]
        missed = verdicts >> 1 != pairs
        if missed.any():
            new, places = np.unique(pairs[missed], return_inverse=True)
            judged = new << 1 | self._stay_apart(new // size - 1, new % size)
            self._verdicts[new % _PAIR_CACHE_SIZE] = judged
            verdicts[missed] = judged[places]
        return verdicts & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces, best and then leftmost first, and see if one across the gap cuts in."""
        model, steps = self._model, self._model.merges
        apart = np.ones(len(left), bool)
        pending = np.flatnonzero(left != NO_PIECE)
        on_left = steps.start[left[pending]]
        on_right = steps.start[right[pending]]
        while len(pending):
            before = steps.last[on_left]
            after = steps.first[on_right]
            found, places = self._keys.find(
                model.hashes[before] * self._shifts[after] + model.hashes[after]
            )
            across = np.full(len(pending), -inf)
            across[found] = model.scores[model.matchable[places]]

            left_score = steps.score[on_left]
            right_score = steps.score[on_right]
            cuts_in = (across > left_score) & (across >= right_score)
            apart[pending[cuts_in]] = False
            goes_on = ~cuts_in & (np.maximum(left_score, right_score) > -inf)
            left_first = left_score >= right_score
            pending = pending[goes_on]
            on_left = (on_left + left_first)[goes_on]
            on_right = (on_right + ~left_first)[goes_on]
        return apart
