"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The golden ratio in 64 bits, an odd multiplier for polynomial hashes.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_PREFILTER_MASK = np.uint32(2**20 - 1)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and last their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into slices that exceed ``budget`` by less than their last row."""
    starts = np.flatnonzero(run_starts(sizes_to_offsets(costs)[:-1] // budget)).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text; a null has none."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array, nulls: pa.Array | None = None
) -> pa.ListArray:
    """Lists that are the runs of ``values`` between ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=nulls)


def binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.LargeBinaryArray:
    """Byte strings that are the runs of ``data`` between ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; a null is empty. Their ``split()`` gives words, parted by ASCII white space alone."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def tokenize_words(texts: pa.Array) -> list[list[bytes]]:
    """Each text's runs of letters and digits, in lower case. A Chinese or Japanese character is a word by itself."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return [
        text.translate(_PUNCTUATION_TO_SPACE).split() for text in to_utf8_bytes(texts)
    ]


def hash_words(texts: Iterable[Iterable[bytes]]) -> np.ndarray:
    """A 64-bit hash for each word of each text, one text after another."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64
    )


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive hashes."""
    count = max(0, len(hashes) - size + 1)
    windows = np.zeros(count, np.uint64)
    for offset in range(size):
        windows += hashes[offset : offset + count]
        windows *= np.uint64(HASH_MULTIPLIER)
    return windows


class SortedKeys:
    """Distinct hashes in ascending order. A bitmap of their low bits spares most misses the binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._screen = np.zeros(int(_PREFILTER_MASK) + 1, bool)
        self._screen[keys & _PREFILTER_MASK] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``hashes`` that hold a key, and the place of each among the keys."""
        likely = np.flatnonzero(self._screen[hashes & _PREFILTER_MASK])
        places = np.searchsorted(self.keys, hashes[likely]).clip(max=len(self.keys) - 1)
        found = self.keys[places] == hashes[likely]
        return likely[found], places[found]
