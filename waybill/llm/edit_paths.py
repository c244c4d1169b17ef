"""Find the minimum-cost edits that make roles alternate, as a shortest path in a layered graph.

A node is a state of the pattern ``(s?(ua)+)?`` between two messages. A path's weight is packed into
one integer. The high digits hold the cost. The fixed-width low digits encode the edits from left to
right and are padded with zeros. Each edit is one octal digit, assigned in alphabetical order of the
edit codes. Comparing weights therefore orders paths by cost and breaks ties lexicographically.

The paths through a chunk of messages can be condensed into edges between its first and last states.
They all cover the same messages, so none is a prefix of another, and a single rank digit preserves
their lexicographic order. This allows a long conversation to be solved chunk by chunk.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

START, OPENED, ASKED, ANSWERED, DONE = STATES = range(5)

# The octal digit, one-letter code and cost of each edit operation.
DELETE, INSERT, KEEP, REROLE = "1234"
EDIT_CODES = {DELETE: "D", INSERT: "I", KEEP: "K", REROLE: "R"}
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

# A message's *kind* is the first letter of its role, or ``OTHER``, uppercased if it is truncated.
OTHER, UNUSABLE = "o", "-"

# Maps each state to its expected role and next state.
_TRANSITIONS = {
    START: ("user", ASKED),
    OPENED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}
_DIGIT_BITS = 3


class Edge(NamedTuple):
    source: int
    target: int
    cost: int
    digits: str


class Edit(NamedTuple):
    """An edit's one-letter code (``initial``), target ``message`` index and any new ``role``."""

    initial: str
    message: int | None
    role: str | None


Layer = Sequence[Edge]


def shortest_paths(layers: Sequence[Layer], target: int) -> dict[int, Edge]:
    """Return the shortest path through all layers from each state that can reach ``target``."""
    width = sum(max(len(edge.digits) for edge in layer) for layer in layers)
    low_bits = _DIGIT_BITS * width
    low_mask = (1 << low_bits) - 1
    weights = {target: 0}
    for layer in reversed(layers):
        next_weights, weights = weights, {}
        for source, next_state, cost, digits in layer:
            if (suffix := next_weights.get(next_state)) is not None:
                edits = int(digits or "0", 8) << low_bits | suffix & low_mask
                weight = (
                    suffix >> low_bits
                ) + cost << low_bits | edits >> _DIGIT_BITS * len(digits)
                weights[source] = min(weight, weights.get(source, weight))
    return {
        source: Edge(
            source, target, weight >> low_bits, _spelled(weight & low_mask, width)
        )
        for source, weight in weights.items()
    }


def condense_layers(layers: Sequence[Layer]) -> list[Edge]:
    """Collapse the layers into one equivalent layer, with each path's rank as its only digit."""
    paths = sorted(_all_pairs_shortest_paths(layers), key=lambda path: path.digits)
    return [
        path._replace(digits=str(rank))
        for source in STATES
        for rank, path in enumerate(
            (path for path in paths if path.source == source), start=1
        )
    ]


def trace_shortest_path(
    layers: Sequence[Layer], source: int, target: int
) -> Iterator[Edge]:
    """Yield the shortest path's edge in each layer. Layers come from :func:`condense_layers`."""
    for layer, digit in zip(layers, shortest_paths(layers, target)[source].digits):
        (path_edge,) = (
            edge for edge in layer if (edge.source, edge.digits) == (source, digit)
        )
        source = path_edge.target
        yield path_edge


def build_message_layers(kinds: str) -> list[Layer]:
    """Build one layer per message."""
    return [_build_message_layer(kind) for kind in kinds]


def find_min_cost_edits(
    kinds: str, source: int = START, target: int = DONE
) -> tuple[int, list[Edit]]:
    """Return the cost and edits of the shortest path through one or more messages."""
    path = shortest_paths(build_message_layers(kinds), target)[source]
    edits, state, message_idx = [], source, 0
    for digit in path.digits:
        role, next_state = _TRANSITIONS[state]
        edits.append(
            Edit(
                EDIT_CODES[digit],
                None if digit == INSERT else message_idx,
                role if digit in (INSERT, REROLE) else None,
            )
        )
        if digit != DELETE:
            state = (
                OPENED
                if digit == KEEP and kinds[message_idx].lower() == "s"
                else next_state
            )
        message_idx += digit != INSERT
    return path.cost, edits


@cache
def _build_message_layer(kind: str) -> list[Edge]:
    """Build the edges for one message's edit and any insertions, ending in ``DONE`` if last."""
    edits = []
    penalty = TRUNCATION_COST * kind.isupper()
    for state, (role, next_state) in _TRANSITIONS.items():
        edits.append(Edge(state, state, EDIT_COSTS[DELETE], DELETE))
        if kind != UNUSABLE:
            edit = KEEP if kind.lower() == role[0] else REROLE
            edits.append(Edge(state, next_state, EDIT_COSTS[edit] + penalty, edit))
    if kind.lower() == "s":
        edits.append(Edge(START, OPENED, EDIT_COSTS[KEEP] + penalty, KEEP))

    insertions = list(_insertion_edges())
    final_edges = [Edge(state, DONE, 0, "") for state in (START, ANSWERED)]
    return _all_pairs_shortest_paths([insertions, edits]) + _all_pairs_shortest_paths(
        [insertions, edits, insertions, final_edges]
    )


def _insertion_edges() -> Iterator[Edge]:
    """Yield edges for up to two consecutive insertions. Three reach the same state as one."""
    for source in _TRANSITIONS:
        state = source
        for count in range(3):
            yield Edge(source, state, count * EDIT_COSTS[INSERT], count * INSERT)
            _, state = _TRANSITIONS[state]


def _all_pairs_shortest_paths(layers: Sequence[Layer]) -> list[Edge]:
    return [
        path for target in STATES for path in shortest_paths(layers, target).values()
    ]


def _spelled(digits: int, width: int) -> str:
    return f"{digits:0{width}o}".rstrip("0")
