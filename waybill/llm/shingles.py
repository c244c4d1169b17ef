"""Represent texts as sets of word shingles, each identified by a 64-bit hash."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from waybill.llm import arrays

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """One sorted set of shingle hashes per text in a batch."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def overlap(self, first: int, second: int) -> int:
        """Return the size of the intersection of the sets at the two indices."""
        left, right = (
            self.values[self.bounds[i] : self.bounds[i + 1]] for i in (first, second)
        )
        return len(np.intersect1d(left, right, assume_unique=True))

    def parity_bitmaps(self, lengths: np.ndarray) -> pa.ListArray:
        """Build a bitmap of ``lengths[i]`` 64-bit words per set, in which each shingle flips a bit.

        The Hamming distance between equal-length bitmaps is at most the size of their sets'
        symmetric difference. XORing a bitmap's two halves gives the bitmap of half its length.
        """
        offsets = arrays.sizes_to_offsets(lengths)
        mask = np.repeat(lengths > 0, self.sizes)
        set_indices = arrays.list_parent_indices(self.bounds)[mask]
        words = np.zeros(offsets[-1], np.int64)
        hashes = (self.values[mask] >> np.uint64(20)).astype(np.int64)
        np.bitwise_xor.at(
            words,
            offsets[set_indices] + (hashes >> 6) % lengths[set_indices],
            1 << (hashes & 63),
        )
        return arrays.to_list_array(offsets, words)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct ``width``-word shingles of each text, after ASCII lowercasing.

    Words are delimited by ASCII whitespace. A text with fewer than ``width`` words yields a single
    shingle, and a text with no words yields the empty set.
    """
    words = arrays.find_words(pc.ascii_lower(texts), arrays.NON_WHITESPACE_MASK)
    vocabulary, vocab_indices = words.distinct()
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[vocab_indices]

    lengths = np.diff(words.bounds)
    words_remaining = np.repeat(words.bounds[1:], lengths) - np.arange(len(hashes))
    shingles = hashes
    padded = np.pad(hashes, (0, width))
    for shift in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + padded[shift : shift - width] * (
            words_remaining > shift
        )
    is_valid = words_remaining >= width
    is_valid[words.bounds[:-1][lengths > 0]] = True
    values = arrays.scramble(shingles[is_valid])
    offsets = arrays.sizes_to_offsets(is_valid)[words.bounds]

    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = arrays.run_start_mask(values, arrays.list_parent_indices(offsets))
    return ShingleSets(values[is_first], arrays.sizes_to_offsets(is_first)[offsets])
