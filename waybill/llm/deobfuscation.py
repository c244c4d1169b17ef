"""Normalise leetspeak, letter spacing and repeated characters with a noisy-channel model.

The observed text is treated as a corrupted form of the intended text. Each observed character has a
few candidates (itself, a letter it substitutes for, or a deletion), which form a lattice. The
restored text is the path that minimises the channel cost of the observation given the candidates,
plus their cost under a character 4-gram model of the corpus. Costs are negative natural logarithms
of probabilities.
"""

import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm import arrays
from waybill.llm.batches import count_slots, with_arrow_columns
from waybill.llm.corpus import sanitized_text

# Leetspeak characters mapped to the letters they can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}
# Unicode names of Cyrillic letters mapped to their Latin homoglyphs.
CYRILLIC_HOMOGLYPHS = {
    "A": "a",
    "IE": "e",
    "O": "o",
    "ER": "p",
    "ES": "c",
    "U": "y",
    "HA": "x",
    "DZE": "s",
    "BYELORUSSIAN-UKRAINIAN I": "i",
    "JE": "j",
}
# Characters inserted between letters to obfuscate a word.
SEPARATORS = " .-_*"
# Leetspeak and separator characters that commonly appear next to a word in normal text.
COMMON_LITERALS = " !("

LEET_COST = 2.0
LITERAL_COST = 3.0
NOISE_IN_RUN_COST = 0.5
ISOLATED_NOISE_COST = 7.0
# Maximum run of one character in the lattice. Further repeats follow the decision for that prefix.
MAX_RUN_LENGTH = 12

# The language model's symbols: a word boundary, a to z, any digit, and any other script or accent.
BOUNDARY, DIGIT, FOREIGN, SYMBOLS = 0, 27, 28, 29
EPSILON_SYMBOL = SYMBOLS
NGRAM_ORDER = 4
NUM_CONTEXTS = SYMBOLS ** (NGRAM_ORDER - 1)

_NON_ASCII = 128
# The lookup tables end after the Cyrillic block. Higher code points are clamped to the last entry.
_MAX_CODE_POINT = 0x500
_CODE_POINTS = range(_MAX_CODE_POINT + 1)
_SYMBOL_LOOKUP = np.full(len(_CODE_POINTS), FOREIGN, np.int32)
_SYMBOL_LOOKUP[:_NON_ASCII] = BOUNDARY
_SYMBOL_LOOKUP[list(string.ascii_lowercase.encode())] = range(1, DIGIT)
_SYMBOL_LOOKUP[list(string.digits.encode())] = DIGIT
_SUBSTITUTIONS = LEET_SUBSTITUTIONS | {
    unicodedata.lookup(f"CYRILLIC SMALL LETTER {name}"): latin
    for name, latin in CYRILLIC_HOMOGLYPHS.items()
}
_SUBSTITUTION_LOOKUP = np.array(
    [
        list(_SUBSTITUTIONS.get(chr(code), "").encode().ljust(2, b"\0"))
        for code in _CODE_POINTS
    ],
    np.uint32,
)
_IS_SEPARATOR = np.isin(_CODE_POINTS, list(SEPARATORS.encode()))
_IS_PUNCTUATION = arrays.build_byte_mask(rb"[.,;:!?]")
_UTF8_CHAR_LENGTHS = np.searchsorted(
    [0, 0xC0, 0xE0, 0xF0], np.arange(256), side="right"
)
_DROP_INDEX = 3


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on the full texts and return costs by context and symbol.

    Each order is interpolated with the next lower one, so no symbol has zero probability. An empty
    corpus gives a uniform distribution.
    """
    counts = count_slots(documents, _character_ngrams, SYMBOLS**NGRAM_ORDER).reshape(
        (SYMBOLS,) * NGRAM_ORDER
    )
    probs = 1 / SYMBOLS
    for backoff in reversed(range(NGRAM_ORDER)):
        order_counts = counts.sum(axis=tuple(range(backoff)))
        total = order_counts.sum(axis=-1, keepdims=True)
        prior = 1 + 0.02 * total
        probs = (order_counts + prior * probs) / (total + prior)
    costs = -np.log(probs).reshape(NUM_CONTEXTS, SYMBOLS)
    return np.column_stack([costs, np.zeros(NUM_CONTEXTS)]).astype(np.float32)


def _character_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the n-gram id of each character, truncating its context at the start of the word."""
    data, _ = arrays.to_utf8_bytes(pc.binary_join_element_wise(_lower(texts), "", " "))
    symbols = np.pad(_SYMBOL_LOOKUP[data[(data & 0xC0) != 0x80]], (NGRAM_ORDER - 1, 0))
    ngrams = symbols[NGRAM_ORDER - 1 :].copy()
    in_word = True
    for lag in range(1, NGRAM_ORDER):
        prev_symbols = symbols[NGRAM_ORDER - 1 - lag : -lag]
        in_word = in_word & (prev_symbols != BOUNDARY)
        ngrams += prev_symbols * in_word * SYMBOLS**lag
    return ngrams


def deobfuscate(documents: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Add ``restored``: the most likely intended ``text``, lowercased and single-spaced.

    Null or blank text gives an empty string. Each row is decoded independently and in full, in time
    linear in its length. An existing ``restored`` column is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(character_model)
    return with_arrow_columns(
        documents,
        sanitized_text(),
        lambda texts: [deobfuscate_batch(texts, model.value)],
        "restored string",
    )


def deobfuscate_batch(texts: pa.Array, character_model: np.ndarray) -> pa.Array:
    """Restore a batch of texts. Words are independent, so each distinct word is decoded once."""
    spans = _join_spaced_letters(
        arrays.find_words(_lower(texts), arrays.NON_WHITESPACE_MASK)
    )
    vocab, inverse = spans.distinct()
    lines = "\n".join([*vocab.to_numpy(zero_copy_only=False), ""])
    decoded = _decode(
        np.frombuffer(lines.encode("utf-32-le"), np.uint32), character_model
    )
    restored = pa.array(decoded.tobytes().decode("utf-32-le").split("\n"))
    return pc.binary_join(
        arrays.to_list_array(spans.bounds, restored.take(inverse)), " "
    )


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.string()))


def _join_spaced_letters(words: arrays.Spans) -> arrays.Spans:
    """Merge three or more single characters separated by single spaces into one span."""
    data, starts, ends, bounds = words
    extra_bytes = ends - starts - _UTF8_CHAR_LENGTHS[data[starts]]
    is_single_char = (extra_bytes == 0) | (
        (extra_bytes == 1) & _IS_PUNCTUATION[data[ends - 1]]
    )
    is_single_space = (starts[1:] - ends[:-1] == 1) & (data[ends[:-1]] == ord(" "))
    joined = np.zeros(len(starts) + 1, bool)
    joined[1:-1] = is_single_char[:-1] & is_single_char[1:] & is_single_space
    joined[bounds] = False
    joined &= np.roll(joined, 1) | np.roll(joined, -1)
    is_start = ~joined[:-1]
    return arrays.Spans(
        data,
        starts[is_start],
        ends[~joined[1:]],
        arrays.sizes_to_offsets(is_start)[bounds],
    )


def _decode(observed: np.ndarray, character_model: np.ndarray) -> np.ndarray:
    """Decode an array of code points containing one span per line.

    A run of separators is a single lattice edge, kept or dropped as a unit. Repeats beyond
    ``MAX_RUN_LENGTH`` are left out of the lattice, and dropped if any earlier repeat in the run is.
    """
    if not len(observed):
        return observed
    is_separator = _IS_SEPARATOR[np.minimum(observed, _MAX_CODE_POINT)]
    starts = np.flatnonzero(
        arrays.run_start_mask(np.where(is_separator, ord(" "), observed))
    )
    run_bounds = np.append(starts, len(observed))
    is_edge = arrays.list_element_positions(run_bounds) < np.where(
        is_separator, 1, MAX_RUN_LENGTH
    )
    decoded, dropped = _decode_characters(observed[is_edge], character_model)

    edge = np.cumsum(is_edge) - 1
    shortened = np.repeat(
        np.logical_or.reduceat(dropped, edge[starts]), np.diff(run_bounds)
    )
    return np.where(is_separator, observed, decoded[edge])[
        ~np.where(is_edge, dropped[edge], shortened)
    ]


def _decode_characters(
    observed: np.ndarray, character_model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded code points and a drop mask. Spans without a letter are unchanged."""
    bounds = np.append(0, np.flatnonzero(observed == ord("\n")) + 1)
    codes = np.minimum(observed, _MAX_CODE_POINT)
    drop_costs = _drop_costs(observed)

    def any_per_span(mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(mask, bounds[:-1])

    is_letter = (_SYMBOL_LOOKUP != BOUNDARY) & (_SYMBOL_LOOKUP != DIGIT)
    has_alternatives = (_SUBSTITUTION_LOOKUP[codes, 0] > 0) | np.isfinite(drop_costs)
    is_ambiguous = any_per_span(is_letter[codes]) & any_per_span(has_alternatives)
    idx = np.flatnonzero(np.repeat(is_ambiguous, np.diff(bounds)))
    positions = arrays.list_element_positions(
        arrays.sizes_to_offsets(np.diff(bounds)[is_ambiguous])
    )

    candidates, symbols, costs = build_lattice(observed[idx], drop_costs[idx])
    starts, contexts = _known_contexts(symbols, costs, positions)
    best_path = viterbi(
        symbols, costs, np.append(starts, len(idx)), character_model, contexts
    )
    decoded = observed.copy()
    dropped = np.zeros(len(observed), bool)
    decoded[idx], dropped[idx] = (
        candidates[np.arange(len(idx)), best_path],
        best_path == _DROP_INDEX,
    )
    return decoded, dropped


def _known_contexts(
    symbols: np.ndarray, costs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices at which all paths share a context, and those contexts.

    This holds at the start of a span and after ``NGRAM_ORDER - 1`` unambiguous characters.
    Splitting the lattice at these indices does not change the best path.
    """
    is_unambiguous = np.isinf(costs[:, 1:]).all(axis=1)
    is_known = True
    in_word = True
    contexts = np.zeros(len(positions), np.int64)
    for lag in range(1, NGRAM_ORDER):
        prev_symbols = np.roll(symbols[:, 0], lag)
        is_known = is_known & (positions >= lag) & np.roll(is_unambiguous, lag)
        in_word = in_word & (positions >= lag) & (prev_symbols != BOUNDARY)
        contexts += prev_symbols * in_word * SYMBOLS ** (lag - 1)
    starts = np.flatnonzero(is_known | (positions == 0))
    return starts, contexts[starts]


def _drop_costs(observed: np.ndarray) -> np.ndarray:
    """Return the cost of dropping each character as noise: a repeat or a separator within a word.

    Noise costs less in a run, as in ``sooo`` or ``s.o.s``, than in isolation.
    """
    codes = np.minimum(observed, _MAX_CODE_POINT)
    is_word_char = ((_SYMBOL_LOOKUP != BOUNDARY) | (_SUBSTITUTION_LOOKUP[:, 0] > 0))[
        codes
    ]
    is_repeat = is_word_char & (observed == np.roll(observed, 1))
    is_separator = (
        _IS_SEPARATOR[codes] & np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
    )
    costs = np.full(len(observed), np.inf, np.float32)
    for noise, period in ((is_repeat, 1), (is_separator, 2)):
        costs[noise] = ISOLATED_NOISE_COST
        costs[noise & (np.roll(noise, period) | np.roll(noise, -period))] = (
            NOISE_IN_RUN_COST
        )
    return costs


def build_lattice(
    observed: np.ndarray, drop_costs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the code points, symbols and channel costs of each character's four candidates.

    These are the character itself, two substitutions and deletion. Invalid ones have infinite cost.
    """
    codes = np.minimum(observed, _MAX_CODE_POINT)
    substitutes = _SUBSTITUTION_LOOKUP[codes]
    candidates = np.column_stack([observed, substitutes, observed])
    symbols = _SYMBOL_LOOKUP[np.minimum(candidates, _MAX_CODE_POINT)]
    symbols[:, _DROP_INDEX] = EPSILON_SYMBOL
    # The model only scores the class (digit or boundary), so the specific character costs extra.
    is_unusual = ((substitutes[:, 0] > 0) | _IS_SEPARATOR[codes]) & ~np.isin(
        observed, list(COMMON_LITERALS.encode())
    )
    literal_costs = LITERAL_COST * (is_unusual & (observed != np.roll(observed, 1)))
    costs = np.column_stack(
        [literal_costs, np.where(substitutes > 0, LEET_COST, np.inf), drop_costs]
    )
    return candidates, symbols, costs


def viterbi(
    symbols: np.ndarray,
    costs: np.ndarray,
    bounds: np.ndarray,
    character_model: np.ndarray,
    contexts: np.ndarray | int = 0,
) -> np.ndarray:
    """Return each character's candidate index on the minimum-cost path through its lattice.

    All lattices are decoded together from their initial ``contexts``, one character per step. Only
    the lowest-cost path per lattice and context is kept, which preserves the optimum.
    """
    lattices = backpointers = np.arange(len(bounds) - 1)
    context, cost = np.full(len(lattices), contexts, np.int64), np.zeros(len(lattices))
    history = []
    while len(lattices):
        pos = bounds[lattices] + len(history)
        path, candidate = np.nonzero(np.isfinite(costs[pos]))
        pos, lattices, context = pos[path], lattices[path], context[path]
        symbol = symbols[pos, candidate]
        cost = cost[path] + costs[pos, candidate] + character_model[context, symbol]
        ended = pos + 1 == bounds[lattices + 1]
        context = np.where(
            symbol == EPSILON_SYMBOL,
            context,
            (context * SYMBOLS + symbol) % NUM_CONTEXTS,
        )
        context[(symbol == BOUNDARY) | ended] = 0

        state = lattices * NUM_CONTEXTS + context
        order = np.lexsort((cost, state))
        best = order[arrays.run_start_mask(state[order])]
        history.append(
            (pos[best], candidate[best], backpointers[path[best]], ended[best])
        )
        backpointers = np.flatnonzero(~ended[best])
        lattices, context, cost = (
            column[best[backpointers]] for column in (lattices, context, cost)
        )

    best_path = np.zeros(len(symbols), np.int64)
    paths = np.empty(0, np.int64)
    for pos, candidate, backpointers, ended in reversed(history):
        paths = np.append(paths, np.flatnonzero(ended))
        best_path[pos[paths]] = candidate[paths]
        paths = backpointers[paths]
    return best_path
