"""Tests for quotation linking, using synthetic messages with known reply trees."""

import random
import textwrap
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    collect_sorted_records,
    table,
)
from tests.support import stage_metric, collect_tuples, disable_broadcast_joins
from waybill.llm import quotations
from waybill.llm.quotations import build_conversations

MESSAGES_SCHEMA = "message_id bigint, sent_at bigint, role string, text string"


def format_quoted_reply(text: str) -> str:
    return "On Monday, Ada wrote:\n" + "\n".join(
        f"> {line}" for line in text.split("\n")
    )


def test_reconstructs_interleaved_trees_and_long_reply_chain(spark, monkeypatch):
    monkeypatch.setattr(quotations, "MESSAGES_PER_BLOCK", 16)
    rng = random.Random(0)
    bodies = {}
    parents = {}
    expected = {}
    messages = []
    for n in range(150):
        parents[n] = (
            n - 1 if 0 < n < 20 else rng.choice([None, *range(max(n - 6, 0), n)])
        )
        bodies[n] = f"Hello all. {random_text(rng, 12)}. {random_text(rng, 9)}?"
        ancestors = [m for m in (parents[n], parents.get(parents[n])) if m is not None]
        history = ""
        for ancestor in reversed(ancestors):
            history = format_quoted_reply(
                f"{textwrap.fill(bodies[ancestor].upper(), 30)}\n{history}"
            )
        messages.append((1000 - n, n, "user", f"{bodies[n]}\n\n{history}"))
        root, turn = expected[1000 - parents[n]][:2] if ancestors else (1000 - n, -1)
        expected[1000 - n] = (
            root,
            turn + 1,
            1000 - parents[n] if ancestors else None,
            bodies[n],
        )

    with disable_broadcast_joins(spark):
        rows = build_conversations(
            table(spark, MESSAGES_SCHEMA, rng.sample(messages, 150))
        ).collect()
    assert {
        r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in rows
    } == expected
    sort_keys = [(-row.conversation_id, row.branch, row.turn) for row in rows]
    assert sort_keys == sorted(set(sort_keys))
    for prev_row, row in pairwise(rows):
        same_branch = (row.conversation_id, row.branch) == (
            prev_row.conversation_id,
            prev_row.branch,
        )
        assert same_branch == (row.parent_id == prev_row.message_id)
    assert any(row.branch for row in rows)


def test_sentences_repeated_in_later_messages_still_match_original_message(spark):
    footer = "This message is confidential and meant only for its addressee."
    steps = ["Load the van.", "Lock the gate.", "Call the depot.", "Sign the form."]
    texts = [
        f"Is the depot open? {footer}",
        f"Lunch at noon? {footer}",
        " ".join(steps),
        *steps,
    ]
    texts += [
        f"It is.\n{format_quoted_reply(texts[0])}",
        "Good.\n> It is.",
        f"Done.\n{format_quoted_reply(texts[2])}",
    ]
    messages = table(
        spark, MESSAGES_SCHEMA, [(n, n, "user", text) for n, text in enumerate(texts)]
    )
    rows = collect_sorted_records(build_conversations(messages), "message_id")
    links = [(row["parent_id"], row["conversation_id"]) for row in rows[7:]]
    assert links == [(0, 0), (7, 0), (2, 2)]


@pytest.mark.parametrize("searches", [quotations.SEARCHES_PER_QUOTE, 2])
def test_parents_match_brute_force(spark, monkeypatch, searches):
    monkeypatch.setattr(quotations, "SEARCHES_PER_QUOTE", searches)
    monkeypatch.setattr(quotations, "MESSAGES_PER_BLOCK", 16)
    rng = random.Random(0)
    sentence_pool = [f"s{n:02}" + "x" * rng.choice([0, 3, 20]) for n in range(60)]

    def sample_sentences() -> set[str]:
        return set(
            rng.choices(
                sentence_pool, [1 / (n + 1) for n in range(60)], k=rng.randint(1, 9)
            )
        )

    message_levels = [
        (
            sample_sentences(),
            sample_sentences() | {"lost" * rng.choice([1, 30])},
            sample_sentences(),
        )
        for _ in range(300)
    ]
    messages, expected = [], {}
    for n, message in enumerate(message_levels):
        lines = (
            f"{'>' * depth}{'. '.join(sorted(sentences))}."
            for depth, sentences in enumerate(message)
        )
        messages.append((n, n, "user", "\n".join(lines)))
        expected[n] = (None, None)
        for depth in (2, 1):
            quote, earlier_bodies = message[depth], enumerate(
                body for body, *_ in message_levels[:n]
            )
            candidates = [
                (len("".join(quote & body)), quote == body, m)
                for m, body in earlier_bodies
            ]
            overlap, _, parent = max(candidates, default=(0, False, None))
            if overlap >= 0.3 * len("".join(message[depth])):
                expected[n] = (parent, depth)

    with disable_broadcast_joins(spark):
        rows = build_conversations(table(spark, MESSAGES_SCHEMA, messages)).collect()
    assert {
        row.message_id: (row.parent_id, row.quote_depth) for row in rows
    } == expected


def test_handles_inline_replies_missing_parents_and_weak_matches(spark):
    texts = [
        "Thanks. Is the depot open on Sunday? And who has the key?",
        "> Is the depot open\n> on Sunday?\nNo.\n> And who has the key?\nBo has it.",
        "Noted.\n> A reply that the archive lost.\n> > And who has the key?",
        "Bo wrote:\nnothing yet\n\nUnrelated.\n> Thanks. Something long from outside the archive.",
        "Too early.\n> This is only said later.",
        "This is only said later.",
    ]
    messages = table(
        spark,
        MESSAGES_SCHEMA,
        [(n, n, "user" if n else None, t) for n, t in enumerate(texts)],
    )
    rows = collect_sorted_records(build_conversations(messages), "message_id")
    assert [
        (row["parent_id"], row["quote_depth"], row["text"]) for row in rows[1:5]
    ] == [
        (0, 1, "No.\n\nBo has it."),
        (0, 2, "Noted."),
        (None, None, texts[3]),
        (None, None, texts[4]),
    ]
    assert rows[0]["chat"] == f"<|im_start|>user\n{texts[0]}<|im_end|>\n"


def test_only_quotes_and_their_attributions_are_removed(spark):
    quote = "> Is the depot open?"
    code = "Run this:\n>>> import os\n>>> os.getcwd()"
    answer = "Yes, from nine to five, and Bo has the key."
    expected = {
        "Is the depot open?": "Is the depot open?",
        f"{answer} On Monday Ada wrote:\n{quote}": answer,
        f"On Sunday it is shut. Ada Byron wrote:\r\n\r\n{quote}": "On Sunday it is shut.",
        f"On Jan. 5 at 9:30 a.m. Ada <ada@mail.test> wrote:\n{quote}\nYes.": "Yes.",
        f"I doubt all that Ada wrote:\n{quote}": "I doubt all that Ada wrote:",
        "Agreed.\nAda wrote:\n> Something that the archive lost.": "Agreed.",
        code: code,
        f"{quote}\n{code}": code,
        f"It works.\n{textwrap.indent(code, '> ')}": "It works.",
    }
    messages = table(
        spark,
        MESSAGES_SCHEMA,
        [(n, n, "user", text) for n, text in enumerate(expected)],
    )
    rows = collect_sorted_records(build_conversations(messages), "message_id")
    assert [row["text"] for row in rows] == list(expected.values())
    assert [row["parent_id"] for row in rows] == [None, 0, 0, 0, 0, None, None, 0, 7]


def test_long_quote_of_common_sentences_links_to_best_match(spark):
    sentences = [f"Item {n}." for n in range(10_000)]
    texts = [
        sentences[1:],
        sentences[:-100],
        sentences[200:],
        ["Noted.\n>", *sentences],
    ]
    messages = table(
        spark,
        MESSAGES_SCHEMA,
        [(n, n, "user", " ".join(t)) for n, t in enumerate(texts)],
    )
    reply = collect_sorted_records(build_conversations(messages), "message_id")[-1]
    assert (reply["parent_id"], reply["text"]) == (0, "Noted.")


def test_output_records_scale_linearly_for_boilerplate_replies(spark):
    def count_output_records(count: int) -> int:
        rng = random.Random(0)
        bodies = [
            " ".join(f"Phrase {n}." for n in rng.sample(range(60), 4))
            for _ in range(count)
        ]
        texts = [
            text + f"\n{format_quoted_reply(bodies[n - 1])}" * (n % 2)
            for n, text in enumerate(bodies)
        ]
        messages = table(
            spark,
            MESSAGES_SCHEMA,
            [(n, n, "user", text) for n, text in enumerate(texts)],
        )
        with stage_metric(spark, "outputRecords") as records_per_stage:
            turns = build_conversations(
                messages.withColumn("sent_at", messages.sent_at % 2)
            )
            assert turns.filter("turn > 0").count() == count // 2
        return sum(records_per_stage)

    assert count_output_records(4000) < 4.5 * count_output_records(1000)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, None, None, text, 9) for text in [*EDGE_CASE_TEXTS, ">" * 5000 + " deep"]
    ]
    rows += [
        (1, 1, "a", "Same words."),
        (2, 1, "a", "Same words."),
        *[(3, 2, "b", "> same words")] * 2,
    ]
    messages = table(spark, f"{MESSAGES_SCHEMA}, turn int", rows)
    turns = collect_tuples(
        build_conversations(messages).select("conversation_id", "turn", "message_id")
    )
    assert turns == [(1, 0, 1), (2, 0, 2), (2, 1, 3), (2, 1, 3)] + [(None, 0, None)] * (
        len(rows) - 4
    )
    assert build_conversations(messages.limit(0)).isEmpty()
