"""Word-level tokenization cache that avoids re-encoding words within a Python worker.

Results are exact for byte-level tokenizers that pre-tokenize with ``SPLIT_PATTERN``. No match
crosses from non-whitespace into whitespace, or from a letter or digit into punctuation, so
splitting a text at those boundaries does not change its tokens.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm import arrays

# Pre-tokenization regex that GPT-2 and derived tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_BYTES = 32 << 20

_IS_ALPHANUMERIC = arrays.build_byte_mask(rb"[A-Za-z0-9]")


class WordCache:
    """A cache of token ids per word, with least-frequently-used eviction above ``max_bytes``.

    ``encode_words`` returns the concatenated token ids for a list of words. ``token_bytes`` holds
    the byte length of each token and is used to recover the word boundaries.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[int]],
        token_bytes: np.ndarray,
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._token_bytes = token_bytes
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a batch."""
        spans = _split_into_words(texts)
        words, word_idx = spans.distinct()
        cache_idx = self._entries(words)
        token_ids = self._ids.take(cache_idx).take(word_idx)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._evict()
        return arrays.to_list_array(
            token_ids.offsets.to_numpy()[spans.bounds], token_ids.values
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and inserting any misses."""
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_idx >= 0)
        self._uses[hits] += 1
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[hits]] = hits
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        token_ids = np.asarray(
            self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist()),
            np.int32,
        )
        offsets = np.searchsorted(
            arrays.sizes_to_offsets(self._token_bytes[token_ids]),
            arrays.to_utf8_bytes(new_words)[1],
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, arrays.to_list_array(offsets, token_ids)]
        )
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return cache_idx

    def _evict(self) -> None:
        keep_mask = self._uses > np.median(self._uses)
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask] // 2


def _split_into_words(texts: pa.Array) -> arrays.Spans:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries. Skipping one is always safe."""
    data, text_offsets = arrays.to_utf8_bytes(texts)
    positions = np.flatnonzero(data < ord("0"))
    byte, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(4)
    )
    # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    after_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = _IS_ALPHANUMERIC[prev1] | (
        ((byte == 0x20) | (byte == 0x0A)) & ~after_space
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.Spans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, text_offsets)
    )
