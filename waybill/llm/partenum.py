"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share at least one.

Sets are grouped into size bands, and each pair is matched in the band of its larger set. Within a
band, the Jaccard threshold becomes an upper bound ``k`` on the Hamming distance between two sets.
The shingle domain is hash-partitioned into parts, each with three subparts. For every pair of
subparts in a part, the set's shingles in that pair are hashed into a signature. It takes two
differences to change all three signatures of a part, so with enough parts at least one must match.

Using more parts than required enables prefix filtering, in which each set omits its least selective
signatures. All sets use the same content-based ordering: signatures with a rare shingle first, then
those with many shingles. Two sets disagree on every signature before the first one they share, so a
prefix can end as soon as changing all of its signatures would take more than ``k`` differences.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from waybill.llm import arrays
from waybill.llm.shingles import ShingleSets

NUM_SUBPARTS = 3
SUBSETS = list(combinations(range(NUM_SUBPARTS), NUM_SUBPARTS - 1))
SKETCH_SLOTS = 1 << 20

_EMPTY_LEVEL = 63
_LARGE_ENOUGH = 15


def sketch_slots(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's slot in the corpus-wide frequency sketch."""
    return (shingles & np.uint64(SKETCH_SLOTS - 1)).astype(np.int64)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each slot's excess over the median count, or 0 if within noise.

    Levels only affect which signatures are emitted, never which pairs are found.
    """
    median = np.median(counts)
    excess = counts - median
    return np.where(excess > 3 * np.sqrt(median) + 8, np.frexp(excess)[1], 0).astype(
        np.uint8
    )


def max_differences(total_size, min_percent: int):
    """Return the maximum Hamming distance of two similar sets whose sizes sum to ``total_size``."""
    return total_size * (100 - min_percent) // (100 + min_percent)


class Signatures(NamedTuple):
    """Signatures and the indices of their sets; ``common`` flags those with no rare shingle."""

    owners: np.ndarray
    values: np.ndarray
    common: np.ndarray


def signatures(sets: ShingleSets, min_percent: int, levels: np.ndarray) -> Signatures:
    """Compute the signatures for a batch of sets. Empty sets produce no signatures."""
    set_idx, band, max_distance = _band_entries(sets.sizes, min_percent)
    slot_offsets = arrays.sizes_to_offsets(
        NUM_SUBPARTS * (max_differences(2 << band, min_percent) + 1)
    )

    shingle_offsets = arrays.sizes_to_offsets(sets.sizes[set_idx])
    entry = arrays.list_parent_indices(shingle_offsets)
    shingles = sets.values[
        (sets.bounds[set_idx] - shingle_offsets[:-1])[entry] + np.arange(len(entry))
    ]
    high_bits = (shingles >> np.uint64(34)).astype(np.int64)
    subpart_idx = slot_offsets[entry] + (high_bits * np.diff(slot_offsets)[entry] >> 30)

    def aggregate_by_signature(
        combine: np.ufunc, values: np.ndarray, initial: int
    ) -> np.ndarray:
        subparts = np.full(slot_offsets[-1], initial, values.dtype)
        combine.at(subparts, subpart_idx, values)
        parts = subparts.reshape(-1, NUM_SUBPARTS).T
        return np.column_stack(
            [combine(parts[a], parts[b]) for a, b in SUBSETS]
        ).ravel()

    content_hash = aggregate_by_signature(np.add, shingles, 0)
    size = aggregate_by_signature(np.add, np.ones(len(shingles), np.int32), 0)
    min_level = aggregate_by_signature(
        np.minimum, levels[sketch_slots(shingles)], _EMPTY_LEVEL
    )

    entry = arrays.list_parent_indices(slot_offsets)
    sort_key = min_level.astype(np.int16) * (_LARGE_ENOUGH + 1) - np.minimum(
        size, _LARGE_ENOUGH
    )
    selected = _prefixes(
        np.argsort((entry << 12) + sort_key, kind="stable"), slot_offsets, max_distance
    )
    entry = entry[selected]
    salt = arrays.scramble(
        ((selected - slot_offsets[entry]) << 6 | band[entry]).astype(np.uint64)
    )
    return Signatures(
        set_idx[entry],
        arrays.scramble(content_hash[selected] + salt),
        min_level[selected] > 0,
    )


def _band_entries(sizes: np.ndarray, min_percent: int) -> tuple[np.ndarray, ...]:
    """Return the set index, band and maximum distance for each band in which a set may match.

    Band ``b`` covers sizes in ``(2**(b - 1), 2**b]``.
    """
    max_sizes = sizes * 100 // min_percent
    first_band, last_band = (
        np.frexp(size - 1)[1].astype(np.int64) for size in (sizes, max_sizes)
    )
    offsets = arrays.sizes_to_offsets(
        np.where(sizes > 0, last_band - first_band + 1, 0)
    )
    set_idx = arrays.list_parent_indices(offsets)
    band = first_band[set_idx] + arrays.list_element_positions(offsets)
    max_match_size = np.minimum(max_sizes[set_idx], 1 << band)
    return set_idx, band, max_differences(sizes[set_idx] + max_match_size, min_percent)


def _prefixes(
    order: np.ndarray, slot_offsets: np.ndarray, max_distance: np.ndarray
) -> np.ndarray:
    """Select each entry's signature prefix from ``order``.

    A signature is kept if ``max_distance`` differences could change all of its predecessors. One
    difference changes two signatures of a part, so only the part's first and last have a cost of 1.
    """
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    parts = list(ranks.reshape(-1, NUM_SUBPARTS).T)
    costs = np.zeros(len(order), np.int8)
    costs[np.minimum.reduce(parts)] = costs[np.maximum.reduce(parts)] = 1
    cost_cumsum = arrays.sizes_to_offsets(costs)
    return order[
        cost_cumsum[:-1]
        <= np.repeat(
            cost_cumsum[slot_offsets[:-1]] + max_distance, np.diff(slot_offsets)
        )
    ]
