"""Quality filtering: heuristic thresholds, then a likelihood ratio of trusted text to the corpus.

Unigrams, bigrams and word suffixes are hashed into buckets, and both the trusted documents and the
whole corpus are modelled as a multinomial over the buckets (as in Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). A text's score is its n-grams' mean log-ratio.
Everything uses DataFrame functions on per-row arrays, so no text or word is ever shuffled.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from waybill.functions.literals import array_literal
from waybill.llm.corpus import sample_labelled_documents, sanitized_text
from waybill.llm.expressions import let, pack_row, total, unpack_row

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"

NUM_BUCKETS = 1 << 14
# Additive smoothing: a pseudocount per bucket that pulls its log-ratio towards 0.
SMOOTHING = 10.0
# Reject a text if its n-grams are on average a third rarer in trusted text than in the corpus.
MIN_LOG_RATIO = math.log(2 / 3)
SUFFIX_LENGTH = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 32
_NGRAMS_PER_WORD = 3


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    max_trusted: int = 50_000,
    buckets: int = NUM_BUCKETS,
) -> list[float]:
    """Return the log-ratio of each bucket's frequency in trusted text to that in all ``documents``.

    The corpus is counted in full. Trusted text is sampled from at most ``max_trusted`` of the
    ``doc_id`` values in ``trusted_ids``. If there is none, all log-ratios are 0 and reject nothing.
    """
    labels = trusted_ids.select("doc_id", lit(1).alias("label"))
    corpus_counts = _count_buckets(documents, buckets)
    trusted_counts = _count_buckets(
        sample_labelled_documents(documents, labels, max_trusted), buckets
    )
    scale = sum(trusted_counts) / max(sum(corpus_counts), 1)
    return [
        round(
            math.log((trusted_count + SMOOTHING) / (scale * corpus_count + SMOOTHING)),
            6,
        )
        for trusted_count, corpus_count in zip(trusted_counts, corpus_counts)
    ]


def evaluate_quality(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add quality metrics computed over each row's full ``text``, and a ``kept`` flag.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in a three-word window that occurs more than once) and ``log_ratio``.
    ``base_failed`` marks texts that are too short or too repetitive. The rest are kept if their
    log-ratio is at least ``min_log_ratio``. A null or empty text gets 0 for every metric and fails.
    Duplicate rows get the same result, and empty input gives empty output. Input columns with these
    names are overwritten.
    """
    ratios = array_literal(list(log_ratios), "double")

    def compute_metrics(words: Column, hashes: Column) -> Column:
        def score_word(word: Column, pos: Column) -> Column:
            word_buckets = _buckets(
                word, hashes[pos], get(hashes, pos - 1), len(log_ratios)
            )
            return reduce(add, (ratios[bucket] for bucket in word_buckets))

        score_sum = total(transform(words, score_word), "double")
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            regexp_count(sanitized_text(), lit(f"[{SYMBOLS}]"))
            .cast("long")
            .alias("n_symbols"),
            _count_duplicate_lines(sanitized_text()).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words, hashes).alias("n_repeat_words"),
            (score_sum / greatest(_NGRAMS_PER_WORD * size(words), lit(1))).alias(
                "log_ratio"
            ),
        )

    # A generator stops Spark from duplicating the metrics in every expression that references one.
    metrics = let(
        _words(),
        lambda words: let(
            _hashes(words), lambda hashes: compute_metrics(words, hashes)
        ),
    )
    with_metrics = documents.select(pack_row(), inline(array(metrics)))
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    evaluated = with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
        }
    )
    return unpack_row(evaluated)


def _words() -> Column:
    # Splitting on a single character is cheaper than a regex match per word.
    normalized = regexp_replace(sanitized_text(), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def _hashes(words: Column) -> Column:
    return transform(words, lambda word: F.hash(word))


def _buckets(
    word: Column, word_hash: Column, previous_hash: Column, buckets: int
) -> list[Column]:
    """Return the hash buckets of a word, its bigram with the previous word, and its suffix."""
    suffix = substring(word, -SUFFIX_LENGTH, SUFFIX_LENGTH)
    bigram_hash = shiftright(coalesce(previous_hash, lit(-1)), 1).bitwiseXOR(word_hash)
    ngram_hashes = word_hash, bigram_hash, shiftright(F.hash(suffix), 2)
    return [pmod(ngram_hash, buckets) for ngram_hash in ngram_hashes]


def _count_buckets(documents: DataFrame, buckets: int) -> list[int]:
    # Unlike higher-order functions, zip and explode share whole-stage codegen with the aggregate.
    previous_words = array_prepend("words", lit(None).cast("string"))
    word, previous = col("word"), col("previous")
    word_buckets = _buckets(
        word, F.hash(word), when(isnotnull(previous), F.hash(previous)), buckets
    )
    counts = dict(
        documents.select(_words().alias("words"))
        .select(inline(arrays_zip("words", previous_words)).alias("word", "previous"))
        .filter(isnotnull(word))
        .select(explode(array(*word_buckets)).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Sorting integers that pack each window's hash and position finds the few candidates. Sorting
    those by their words then rules out hash collisions, so the count is exact.
    """

    def encode_window(first_hash: Column, pos: Column) -> Column:
        window_hash = first_hash.cast("long")
        for offset in range(1, REPEAT_WINDOW):
            window_hash = shiftleft(window_hash, 1).bitwiseXOR(hashes[pos + offset])
        return shiftleft(window_hash, _POSITION_BITS).bitwiseOR(pos)

    def decode_window(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        window = concat_ws(
            " ", *(words[pos + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(starts, lambda pos, i: least(pos - get(starts, i - 1), width))
        )

    first_hashes = F.slice(
        hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))
    )
    candidates = _filter_duplicates_by_key(
        transform(first_hashes, encode_window),
        lambda key: shiftright(key, _POSITION_BITS),
    )
    repeats = _filter_duplicates_by_key(
        transform(candidates, decode_window), lambda candidate: candidate["window"]
    )
    return let(sort_array(repeats["at"]), count_covered_words)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` is not unique. Values must sort by ``key`` first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
