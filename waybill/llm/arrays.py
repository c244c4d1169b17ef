"""Vectorized operations on flattened batches of strings and lists, avoiding per-word Python loops.

Variable-length lists are stored as a flat array of values and an array of *offsets*: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_element_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each value's position within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(ends - starts)
    range_indices = list_parent_indices(offsets)
    return range_indices, (starts - offsets[:-1])[range_indices] + np.arange(
        offsets[-1]
    )


def find_matching_indices(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``values`` and ``sorted_keys`` of every pair of equal elements."""
    starts = np.searchsorted(sorted_keys, values)
    matched = np.flatnonzero(starts < len(sorted_keys))
    matched = matched[sorted_keys[starts[matched]] == values[matched]]
    range_indices, key_indices = expand_ranges(
        starts[matched], np.searchsorted(sorted_keys, values[matched], "right")
    )
    return matched[range_indices], key_indices


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices that group lists into chunks of about ``chunk_size`` values.

    Lists are never split, so the last list in a chunk may push it over ``chunk_size``.
    """
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_size))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a lookup table marking which of the 256 byte values match a regular expression."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


NON_WHITESPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")
LOWER_ALPHANUMERIC_MASK = build_byte_mask(rb"[a-z0-9\x80-\xFF]")


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buf, data = texts.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Spans(NamedTuple):
    """Ordered byte ranges in a batch of strings, grouped by string via the ``bounds`` offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the text of each span."""
        if np.array_equal(self.starts[1:], self.ends[:-1]) and len(self.ends):
            return self._between(np.append(self.starts, self.ends[-1]).astype(np.int32))
        offsets = np.full(2 * len(self.starts) + 1, len(self.data), np.int32)
        offsets[:-1:2], offsets[1::2] = self.starts, self.ends
        return self._between(offsets).take(np.arange(0, len(offsets) - 1, 2, np.int32))

    def _between(self, offsets: np.ndarray) -> pa.Array:
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.data)
        return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct strings and each span's index."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def find_words(texts: pa.Array, is_word_byte: np.ndarray) -> Spans:
    """Tokenize each string into maximal runs of word bytes."""
    data, offsets = to_utf8_bytes(texts)
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))
