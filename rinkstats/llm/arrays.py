"""Vectorized NumPy helpers for ragged arrays, hashing and word splitting on batches of text."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Lookup tables that flag which bytes belong to a word, applied after ASCII lowercasing.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column as UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.binary()).to_pylist()
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class SpanHashes:
    """Computes the 64-bit polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        powers = np.full(size + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * pow(_HASH_BASE, -size - 1, 2**64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given spans, mixing the results so that any subset of bits is usable."""
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix64(raw_hashes + (ends - starts).astype(np.uint64))

    def sliding(self, width: int) -> np.ndarray:
        """Return the unmixed rolling hash of every window of ``width`` values."""
        return (self._sums[width:] - self._sums[:-width]) * self._inverse_powers[
            :-width
        ]


class TextBuffer(NamedTuple):
    """A string or binary column as contiguous bytes and offsets. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def hashes(self) -> np.ndarray:
        return SpanHashes(self.data).of(self.offsets[:-1], self.offsets[1:])

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


class WordSpans(NamedTuple):
    """Byte spans of words in lowercased ``data``. The words of text ``i`` start at ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, alphabet: bytes) -> Self:
        """Split each text into words, defined as maximal runs of bytes flagged in ``alphabet``."""
        data, text_offsets = TextBuffer.of(column).lower()
        is_word_byte = np.frombuffer(data.tobytes().translate(alphabet), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return SpanHashes(self.data).of(self.starts, self.ends)

    def to_arrow(self) -> pa.BinaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = TextBuffer(self.data, boundaries).to_arrow()
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))
