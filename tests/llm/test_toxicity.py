"""Tests for deobfuscation against brute force, and the toxicity classifier on held-out data."""

import random
import re
import shutil
import time
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted_records,
    stored,
    table,
)
from waybill.llm import deobfuscation
from waybill.llm.corpus import sample_labelled_documents
from waybill.llm.deobfuscation import (
    deobfuscate,
    fit_character_model,
    deobfuscate_batch,
    viterbi,
)
from waybill.llm.queries import toxicity_scores
from waybill.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, label int"
# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "fool"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 30)}, a good book! You {random_text(rng, 5)}."
        for _ in range(400)
    ]
    texts[:80] = [
        f"{text} You {rng.choice(INSULTS)} {random_text(rng, 3)}" for text in texts[:80]
    ]
    labels = [(n, int(n < 80)) for n in range(400)] + [(None, 1), (400, None), (0, 1)]
    return fit_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS[:8]),
        table(spark, LABELS_SCHEMA, labels),
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    expected = {
        "You 1D10T!": "you idiot!",
        "you s t u p i d l.o.s.e.r": "you stupid loser",
        "$tuuuupid f0000l": "stupid fool",
        "i-d-1-o-t, fooooool": "idiot, fool",
        "a good book,  2024 555-0100": "a good book, 2024 555-0100",
        "l..o..s..e..r s-_-t-_-u-_-p-_-i-_-d good... book": "loser stupid good... book",
        "l\u043es\u0435r \u0456d\u0456\u043et": "loser idiot",
        "": "",
    }
    restored = deobfuscate_batch(pa.array(list(expected)), model.character_model)
    assert restored.to_pylist() == list(expected.values())


def test_deobfuscates_at_any_offset_in_a_long_span(model):
    # The obfuscated words are synthetic test data.
    for obfuscated, expected in (
        ("$tup1d", "stupid"),
        ("l.o.s.e.r", "loser"),
        ("stup1d", "stupid"),
    ):
        restored = deobfuscate_batch(
            pa.array(["," * n + obfuscated for n in range(300)]), model.character_model
        )
        assert restored.to_pylist() == ["," * n + expected for n in range(300)]


def test_splitting_spans_does_not_change_the_result(model, monkeypatch):
    rng = random.Random(0)
    # Synthetic text, deliberately obfuscated with leetspeak and either joined or spaced out.
    leet_table = str.maketrans("oie ", "013-")
    texts = [random_text(rng, 80).translate(leet_table) for _ in range(20)]
    texts = pa.array(texts + [" ".join(text) for text in texts])
    split_result = deobfuscate_batch(texts, model.character_model)
    monkeypatch.setattr(
        deobfuscation,
        "_known_contexts",
        lambda *lattice: (np.flatnonzero(lattice[-1] == 0), 0),
    )
    assert split_result == deobfuscate_batch(texts, model.character_model)


def test_viterbi_finds_the_minimum_cost_path(model):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 1, 6, 3, 6, 2, 5])
    symbols = rng.choice(
        [0, 1, 4, 9, 15, 20, deobfuscation.EPSILON_SYMBOL], (offsets[-1], 4)
    )
    costs = rng.uniform(0, 6, symbols.shape)
    costs[:, 1:][rng.random((len(costs), 3)) < 0.3] = np.inf

    def compute_path_cost(start: int, path) -> float:
        context, cost = 0, 0.0
        for position, candidate in enumerate(path, start):
            symbol = symbols[position, candidate]
            cost += costs[position, candidate] + model.character_model[context, symbol]
            if symbol != deobfuscation.EPSILON_SYMBOL:
                context = (
                    symbol
                    and (context * deobfuscation.SYMBOLS + symbol)
                    % deobfuscation.NUM_CONTEXTS
                )
        return cost

    best_path = viterbi(symbols, costs, offsets, model.character_model)
    for start, end in zip(offsets, offsets[1:]):
        min_cost = min(
            compute_path_cost(start, path)
            for path in product(range(4), repeat=end - start)
        )
        assert compute_path_cost(start, best_path[start:end]) == pytest.approx(min_cost)


def symbol_of(character: str) -> int:
    if not character.isascii():
        return deobfuscation.FOREIGN
    if character.isdigit():
        return deobfuscation.DIGIT
    return (
        ord(character) - ord("a") + 1 if character.isalpha() else deobfuscation.BOUNDARY
    )


def context_symbol_pairs(text: str) -> list[tuple[int, int]]:
    """Return each character's context (up to three preceding symbols in its word) and symbol."""
    pairs, context = [], 0
    for symbol in map(symbol_of, text):
        pairs.append((context, symbol))
        context = (
            symbol
            and (context * deobfuscation.SYMBOLS + symbol) % deobfuscation.NUM_CONTEXTS
        )
    return pairs


def test_character_model_matches_python_reference(spark):
    texts = [random_text(random.Random(n), 40) for n in range(9)] + [
        "Él dijo: 12 AÑOS",
        None,
        "",
    ]
    pairs = [
        pair
        for text in texts
        for pair in context_symbol_pairs(f"{text or ''} ".lower())
    ]
    costs = fit_character_model(documents(spark, texts))
    ngram_counts = [
        Counter((c % deobfuscation.SYMBOLS**n, s) for c, s in pairs) for n in range(4)
    ]
    for context, symbol in {*pairs, (5, 26), (20_000, 1)}:
        probability = 1 / deobfuscation.SYMBOLS
        for length, counts in enumerate(ngram_counts):
            context_suffix = context % deobfuscation.SYMBOLS**length
            total = sum(
                counts[context_suffix, next_symbol]
                for next_symbol in range(deobfuscation.SYMBOLS)
            )
            probability = (
                counts[context_suffix, symbol] + (1 + 0.02 * total) * probability
            ) / (1 + 1.02 * total)
        assert costs[context, symbol] == pytest.approx(-np.log(probability), rel=1e-5)


def test_restored_words_are_minimum_cost_decodings(model):
    def get_candidates(word: str, position: int) -> list[tuple[str, float]]:
        char = word[position]
        is_repeat = position > 0 and word[position] == word[position - 1]
        candidates = [
            (letter, 2.0) for letter in deobfuscation.LEET_SUBSTITUTIONS.get(char, "")
        ]
        candidates.append((char, 3.0 * (char in "01$." and not is_repeat)))
        for pattern, period in ((r"(?<=([^.]))\1", 1), (r"(?<=[^.])\.(?=[^.])", 2)):
            if position in (
                noise_positions := {m.start() for m in re.finditer(pattern, word)}
            ):
                candidates.append(
                    (
                        "",
                        (
                            0.5
                            if noise_positions & {position - period, position + period}
                            else 7.0
                        ),
                    )
                )
        return candidates

    rng = random.Random(0)
    # Deliberately garbled words, generated as test data.
    random_strings = (
        "".join(rng.choices("flo01$.", k=rng.randint(1, 6))) for _ in range(300)
    )
    words = [
        word for word in random_strings if re.search("[a-z]", word) and ".." not in word
    ]
    for word, restored in zip(
        words, deobfuscate_batch(pa.array(words), model.character_model).to_pylist()
    ):
        costs = {}
        for path in product(
            *(get_candidates(word, position) for position in range(len(word)))
        ):
            decoded = "".join(letter for letter, _ in path)
            model_cost = sum(
                model.character_model[pair]
                for pair in context_symbol_pairs(f"{decoded} ")
            )
            costs[decoded] = min(
                model_cost + sum(cost for _, cost in path), costs.get(decoded, np.inf)
            )
        assert costs[restored] == pytest.approx(min(costs.values()), abs=1e-3)


def test_deobfuscates_million_character_run_within_time_limit(model):
    start_time = time.process_time()
    texts = pa.array([f"lo{'s' * 1_000_000}er", "." * 1_000_000 + "id10t"])
    assert deobfuscate_batch(texts, model.character_model).to_pylist() == [
        "loser",
        "." * 1_000_000 + "idiot",
    ]
    assert time.process_time() - start_time < 10


def test_unmatched_labels_do_not_count_toward_sample_size(spark):
    labels = spark.range(50_000).selectExpr("id AS doc_id", "1 AS label")
    assert (
        sample_labelled_documents(documents(spark, ["text"] * 30), labels, 20).count()
        == 20
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    filler = random_text(random.Random(1), 20_000)
    texts = [
        "what a 5tup1d one",
        f"{filler} i d i o t",
        "looooser",
        filler,
        "a good book",
    ]
    rows = collect_sorted_records(score_toxicity(documents(spark, texts), model))
    assert [row["predicted"] for row in rows] == [1, 1, 1, 0, 0]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs = table(
        spark,
        "doc_id bigint, text string, Score string",
        [(None, t, "old") for t in EDGE_CASE_TEXTS],
    )
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"]
    assert [0 < row.score < 0.5 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_TEXTS
    )
    restored = collect_sorted_records(
        deobfuscate(documents(spark, EDGE_CASE_TEXTS[:6]), model.character_model)
    )
    assert [row["restored"] for row in restored] == ["", "", "", "", "one", "two words"]


def test_model_without_training_signal_flags_nothing(spark, caplog):
    docs = documents(spark, ["one text", "another"])
    untrained_model = fit_toxicity(docs.limit(0), table(spark, LABELS_SCHEMA, []))
    assert "no text will be flagged" in caplog.text
    assert [
        row.predicted for row in score_toxicity(docs, untrained_model).collect()
    ] == [0, 0]
    assert score_toxicity(docs.limit(0), untrained_model).isEmpty()

    training_docs = documents(spark, ["one text", "another", None])
    featureless_model = fit_toxicity(
        training_docs, table(spark, LABELS_SCHEMA, [(0, 1), (1, 0), (2, 0)])
    )
    assert featureless_model.scores(pa.array(["one text"])) == pytest.approx(
        [1 / 3], abs=0.01
    )


def test_predicts_most_held_out_labels_without_leakage(spark, larger_sample, tmp_path):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in stored(larger_sample, "labels")
    }
    rows = toxicity_scores(spark, larger_sample).collect()
    outcomes = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    toxic_predictions = [predicted for label, predicted in outcomes if label]
    clean_predictions = [predicted for label, predicted in outcomes if not label]
    assert len(rows) == len(stored(larger_sample, "documents"))
    assert np.mean(toxic_predictions) >= 0.6 and np.mean(clean_predictions) <= 0.03

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        {"doc_id": doc_id, "toxic": label ^ (doc_id in held_out_ids)}
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{larger_sample}/documents.parquet", tmp_path)
    retrained_scores = dict(
        toxicity_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        {row.doc_id: row.score for row in rows}, abs=1e-9
    )
