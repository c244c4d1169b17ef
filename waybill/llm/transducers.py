"""Finite-state transducers for byte-level BPE: bytes to token ids, and bytes to characters."""

import math
from collections.abc import Iterable, Mapping

MAX_TRANSITIONS = 600_000


class MergeTransducer:
    """A deterministic transducer that produces BPE tokens without running the merge loop.

    A token sequence is the BPE encoding of its bytes if and only if no merge would cross the
    boundary between adjacent tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
    2023). This defines a nondeterministic transducer over the possible start positions of the
    current token, which is determinized lazily here. A state is the bytes read but not yet emitted,
    and represents all remaining candidate start positions. A transition emits the tokens common to
    all candidates, so lookahead is bounded by the vocabulary rather than the input. Transitions are
    cached on first use, and the whole cache is cleared when it reaches ``max_transitions`` entries.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._seams = {
            token: self._last_merge(token) for token in ranks if len(token) > 1
        }
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_transitions = max_transitions
        # Maps a state plus the next byte to the number of bytes to emit.
        self._transitions: dict[bytes, int] = {}
        # Maps a byte string to the length of its last token, assuming the input ends there.
        self._endings: dict[bytes, int] = {}

    def encode(self, pieces: Iterable[bytes]) -> list[int]:
        """Encode each piece from the start state and return the concatenated token ids."""
        token_ids: list[int] = []
        transitions = self._transitions
        for piece in pieces:
            start = 0
            for end in range(2, len(piece) + 1):
                emit_length = transitions.get(piece[start:end])
                if emit_length is None:
                    emit_length = self._add_transition(piece[start:end])
                if emit_length:
                    token_ids += self._output(piece[start : start + emit_length])
                    start += emit_length
            token_ids += self._output(piece[start:])
        return token_ids

    def _add_transition(self, pending: bytes) -> int:
        """Backtrack all candidates to their last common token boundary, then cache and return it."""
        if max(len(self._transitions), len(self._endings)) >= self._max_transitions:
            self._transitions.clear()
            self._endings.clear()
        prefixes = self._prefixes
        candidate_starts = {
            start for start in range(len(pending)) if pending[start:] in prefixes
        }
        while len(candidate_starts) > 1:
            candidate_starts.remove(last_start := max(candidate_starts))
            candidate_starts.add(last_start - self._ending(pending[:last_start]))
        emit_length = self._transitions[pending] = candidate_starts.pop()
        return emit_length

    def _output(self, data: bytes) -> list[int]:
        token_ids = []
        while data:
            length = self._endings.get(data) or self._ending(data)
            token_ids.append(self._ranks[data[-length:]])
            data = data[:-length]
        return token_ids[::-1]

    def _ending(self, data: bytes) -> int:
        """Return the length of the unique suffix token compatible with the preceding encoding."""
        if length := self._endings.get(data):
            return length
        for start in range(len(data)):
            if (suffix := data[start:]) in self._ranks:
                prefix = data[:start]
                if not prefix or self._stay_apart(
                    prefix[-self._ending(prefix) :], suffix
                ):
                    break
        self._endings[data] = len(suffix)
        return len(suffix)

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Check whether two tokens can be adjacent by undoing their merges in reverse order.

        The subtokens at the boundary must never form a merge with a lower rank than the one just
        undone. Ties go to the leftmost merge.
        """
        ranks, rank_limit = self._ranks, math.inf
        while ranks.get(left + right, math.inf) >= rank_limit:
            left_rank = ranks[left] if len(left) > 1 else -1
            right_rank = ranks[right] if len(right) > 1 else -1
            if left_rank > right_rank:
                left = left[self._seams[left] :]
                rank_limit = left_rank
            elif right_rank >= 0:
                right = right[: self._seams[right]]
                rank_limit = right_rank + 1
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> int:
        """Find the split offset of the merge that produces ``token``, which rank files omit."""
        boundaries = list(range(len(token) + 1))
        token_rank = self._ranks[token]
        while len(boundaries) > 3:
            pair_ranks = [
                self._ranks.get(token[a:b], token_rank)
                for a, b in zip(boundaries, boundaries[2:])
            ]
            if min(pair_ranks) >= token_rank:
                raise ValueError(
                    f"The token {token!r} is not a merge of two earlier tokens"
                )
            del boundaries[pair_ranks.index(min(pair_ranks)) + 1]
        return boundaries[1]


# Transitions for well-formed UTF-8 as (state, min byte, max byte, next state).
_UTF8_TRANSITION_RANGES = (
    ("start", 0x00, 0x7F, "start"),
    ("start", 0xC2, 0xDF, "one more"),
    ("start", 0xE0, 0xE0, "after E0"),
    ("start", 0xE1, 0xEC, "two more"),
    ("start", 0xED, 0xED, "after ED"),
    ("start", 0xEE, 0xEF, "two more"),
    ("start", 0xF0, 0xF0, "after F0"),
    ("start", 0xF1, 0xF3, "three more"),
    ("start", 0xF4, 0xF4, "after F4"),
    ("after E0", 0xA0, 0xBF, "one more"),
    ("after ED", 0x80, 0x9F, "one more"),
    ("after F0", 0x90, 0xBF, "two more"),
    ("after F4", 0x80, 0x8F, "two more"),
    ("three more", 0x80, 0xBF, "two more"),
    ("two more", 0x80, 0xBF, "one more"),
    ("one more", 0x80, 0xBF, "start"),
)
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, min_byte, max_byte, next_state in _UTF8_TRANSITION_RANGES
    for byte in range(min_byte, max_byte + 1)
}


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder for arbitrary chunks. Malformed bytes become U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode ``chunk``, buffering any incomplete trailing character for the next call."""
        data = self._held + chunk
        state, n_pending = "start", 0
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        for byte in data[-3:]:
            if (state, byte) not in _UTF8_TRANSITIONS:
                state, n_pending = "start", 0
            state = _UTF8_TRANSITIONS.get((state, byte), "start")
            n_pending = 0 if state == "start" else n_pending + 1
        end = len(data) - n_pending
        self._held = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
