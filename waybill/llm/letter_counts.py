"""Find the words at edit distance 1 within a cell, using letter-count vectors.

A substitution removes one letter and adds another, and a deletion only removes one, so the count
vectors are within L1 distance 2. A k-d tree finds these candidates. The difference of two vectors
identifies the edited letters. Letter order is then verified by applying the edit at every possible
position and looking up the result. Anagrams share a vector and are never compared pairwise.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from waybill.llm import arrays
from waybill.llm.kd_tree import KdTree

VECTORS_PER_LEAF = 2
QUERY_COUNTS_PER_CHUNK = 100_000
EDITS_PER_CHUNK = 500_000


def encode_words(words: pa.Array, alphabet: np.ndarray) -> np.ndarray:
    """Encode equal-length words as rows of indices into ``alphabet`` (sorted code points)."""
    text = arrays.to_utf8_bytes(words)[0].tobytes().decode()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    indices = np.searchsorted(alphabet, codes).astype(np.min_scalar_type(len(alphabet)))
    return indices.reshape(len(words), -1)


def count_letters(encoded: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the letter-count vector of each encoded word."""
    slots = np.arange(len(encoded))[:, None] * alphabet_size + encoded
    counts = np.bincount(slots.ravel(), minlength=len(encoded) * alphabet_size)
    return counts.reshape(-1, alphabet_size).astype(
        np.min_scalar_type(-encoded.shape[1] - 1)
    )


class WordIndex:
    """Index of distinct, equal-length encoded words, with a k-d tree of distinct count vectors."""

    def __init__(self, encoded: np.ndarray, alphabet_size: int):
        self._spelled = encoded
        self._letters = alphabet_size
        self._vectors, _ = _distinct_rows(count_letters(encoded, alphabet_size))
        self._tree = KdTree(self._vectors, VECTORS_PER_LEAF)
        leaves = self._tree.leaf_of(self._vectors)
        self._vectors = self._vectors[np.argsort(leaves)]
        self._leaf_bounds = arrays.sizes_to_offsets(np.bincount(leaves))

        self._weights = arrays.scramble(
            np.arange(1, encoded.shape[1] + 1, dtype=np.uint64)
        )
        hashes = encoded @ self._weights
        self._by_hash = np.argsort(hashes)
        self._hashes = hashes[self._by_hash]

    def near(self, queries: np.ndarray, is_indexed: np.ndarray) -> Iterator[np.ndarray]:
        """Yield stacked indices of query and indexed words one substitution or deletion apart.

        ``queries`` are all the same length as the indexed words, or all one letter longer.
        ``is_indexed`` flags those also in the index, whose pairs are emitted in one direction only.
        """
        vectors, inverse = _distinct_rows(count_letters(queries, self._letters))
        one_way = np.bincount(inverse, is_indexed, len(vectors)) > 0
        slots = (inverse[:, None] * self._letters + queries).ravel()
        by_slot = np.argsort(slots, kind="stable")
        slot_bounds = arrays.sizes_to_offsets(
            np.bincount(slots, minlength=vectors.size)
        )
        is_substitution = queries.shape[1] == self._spelled.shape[1]
        partial_hashes = self._hashes_without_each_letter(queries, is_substitution)

        step = QUERY_COUNTS_PER_CHUNK // self._letters + 1
        for offset in range(0, len(vectors), step):
            vector, removed, added = self.edits_in_range(
                vectors[offset : offset + step], is_substitution
            )
            mask = ~one_way[offset + vector] | (added < removed)
            slot = ((offset + vector) * self._letters + removed)[mask]
            added = added[mask]
            starts = slot_bounds[slot]
            ends = slot_bounds[slot + 1]
            for chunk in arrays.chunk_slices(ends - starts, EDITS_PER_CHUNK):
                edit_idx, sorted_idx = arrays.expand_ranges(starts[chunk], ends[chunk])
                query_idx, pos = np.divmod(by_slot[sorted_idx], queries.shape[1])
                letter = added[chunk][edit_idx]
                hashes = partial_hashes[query_idx, pos]
                if is_substitution:
                    hashes += letter.astype(np.uint64) * self._weights[pos]
                candidate_idx, hash_idx = arrays.find_matching_indices(
                    hashes, self._hashes
                )
                edits = (
                    query_idx[candidate_idx],
                    pos[candidate_idx],
                    letter[candidate_idx],
                )
                yield self._verified(queries, *edits, self._by_hash[hash_idx])

    def edits_in_range(
        self, vectors: np.ndarray, is_substitution: bool
    ) -> tuple[np.ndarray, ...]:
        """Return each (vector index, removed letter, added letter) that gives an indexed vector."""
        query, leaf = self._tree.leaves_in_range(vectors, int(is_substitution), 1)
        pair_idx, vector_idx = arrays.expand_ranges(
            self._leaf_bounds[leaf], self._leaf_bounds[leaf + 1]
        )
        delta = self._vectors[vector_idx] - vectors[query[pair_idx]]
        in_range = np.abs(delta).sum(axis=1) == 1 + is_substitution
        delta = delta[in_range]
        return (
            query[pair_idx[in_range]].astype(np.int64),
            delta.argmin(axis=1),
            delta.argmax(axis=1),
        )

    def _hashes_without_each_letter(
        self, queries: np.ndarray, is_substitution: bool
    ) -> np.ndarray:
        """Hash each word with each position in turn zeroed (substitution) or removed (deletion)."""
        if is_substitution:
            terms = queries * self._weights
            return terms.sum(axis=1, keepdims=True) - terms
        shifted = queries[:, 1:] * self._weights
        prefix_correction = np.cumsum(queries[:, :-1] * self._weights - shifted, axis=1)
        return shifted.sum(axis=1, keepdims=True) + np.pad(
            prefix_correction, ((0, 0), (1, 0))
        )

    def _verified(self, queries: np.ndarray, *edits: np.ndarray) -> np.ndarray:
        """Apply (query, position, new letter, indexed word) edits and return the matching pairs."""
        query_idx, pos, letter, match_idx = edits
        positions = np.arange(self._spelled.shape[1])
        if queries.shape[1] == len(positions):
            edited = queries[query_idx]
            edited[np.arange(len(query_idx)), pos] = letter
        else:
            # Deleting any letter of a run gives the same word, so deduplicate to the first.
            is_run_start = (pos == 0) | (
                queries[query_idx, pos] != queries[query_idx, pos - 1]
            )
            query_idx = query_idx[is_run_start]
            pos = pos[is_run_start]
            match_idx = match_idx[is_run_start]
            edited = np.where(
                positions < pos[:, None],
                queries[query_idx, :-1],
                queries[query_idx, 1:],
            )
        return np.stack([query_idx, match_idx])[
            :, (edited == self._spelled[match_idx]).all(axis=1)
        ]


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the inverse indices that map each input row to them."""
    row_bytes = matrix.view(f"V{matrix.strides[0]}").ravel()
    _, first_idx, inverse = np.unique(row_bytes, return_index=True, return_inverse=True)
    return matrix[first_idx], inverse
