"""Test conversation repair against a brute-force edit script search. All turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from tests.llm.corpora import table
from tests.support import sort_rows, get_physical_plan, collect_tuples
from waybill.llm import edit_paths
from waybill.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_messages,
)
from waybill.llm.queries import audit_conversations
from waybill.runtime import materialize

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BEGUN = re.compile("s?(ua)*u?")
COMPLETE = re.compile("(s?(ua)+)?")


def enumerate_edit_scripts(messages, initials="", budget=99):
    """Yield each (cost, audit, messages) repair of (role, text, fault) rows within ``budget``."""
    if budget < 0 or not BEGUN.fullmatch(initials):
        return
    if not messages and COMPLETE.fullmatch(initials):
        yield 0, "", []
    for cost, op_code, emitted, remaining in moves(messages):
        next_initials = initials + "".join(role[:1] or "?" for role, _ in emitted)
        for tail_cost, audit, tail_messages in enumerate_edit_scripts(
            remaining, next_initials, budget - cost
        ):
            yield cost + tail_cost, op_code + audit, emitted + tail_messages


def moves(messages):
    for speaker in ("user", "assistant"):
        yield 2, "I", [(speaker, "")], messages
    if messages:
        (role, text, fault), remaining = messages[0], messages[1:]
        yield 3, "D", [], remaining
        if fault in (None, "truncated"):
            yield bool(fault), "K", [(role, text)], remaining
            for speaker in ("user", "assistant"):
                yield 2 + bool(fault), "R", [(speaker, text)], remaining


def find_best_edit_script(messages):
    """Return the minimum of ``enumerate_edit_scripts``, using forward DP to handle long inputs."""
    best_by_state = {"": (0, "", [])}

    def relax(rows, allowed_ops, next_best):
        for initials, (cost, audit, repaired) in list(best_by_state.items()):
            for edit_cost, op_code, emitted, _ in moves(rows):
                next_initials = initials + "".join(
                    role[:1] or "?" for role, _ in emitted
                )
                if op_code in allowed_ops and BEGUN.fullmatch(next_initials):
                    state = {"u": "u", "a": "ua"}.get(next_initials[-1:], next_initials)
                    script = (cost + edit_cost, audit + op_code, repaired + emitted)
                    next_best[state] = min(script, next_best.get(state, script))
        return next_best

    for message in [*messages, None]:
        for _ in range(3):
            relax([], "I", best_by_state)
        best_by_state = relax([message], "DKR", {}) if message else best_by_state
    return min(
        script for state, script in best_by_state.items() if COMPLETE.fullmatch(state)
    )


def label_faults(rows):
    """Sort (turn, role, text) rows and return them as (role, text, fault) tuples."""
    sortable_rows = [
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    ]
    messages, seen = [], set()
    for *_, role, text in sorted(sortable_rows):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        messages.append(
            (role, text, next((name for name in checks if checks[name]), None))
        )
        seen.add((role, text))
    return messages


def expected_audit(rows) -> tuple:
    messages = label_faults(rows)
    turns = {turn for turn, *_ in rows} - {None}
    faults = [fault for *_, fault in messages]
    cost, audit, repaired = find_best_edit_script(messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]

    def random_message(size: int) -> tuple:
        body = f"Note {rng.randrange(size)}"
        texts = [
            f"{body}.",
            f"{body}!\n",
            f"{body}? ",
            body,
            f"{body}. ",
            "é🙂",
            " \t\x0b",
            "",
            None,
        ]
        turn = rng.choice([None, *[rng.randrange(-2, 2 * size)] * 9])
        return turn, rng.choice(roles), rng.choice(texts[:3] * 3 + texts)

    turns_by_id = {
        n: [random_message(size) for _ in range(size)]
        for n, size in enumerate([*range(1, 9)] * 15)
    }
    turns_by_id[None] = [random_message(300) for _ in range(300)]
    turns_by_id[-1] = [(5, "user", "Again.")] * 600 + [(6, "assistant", "x" * 300_000)]
    turns_by_id[-2] = [(turn, "user", f"Only me, {turn}.") for turn in range(41)]
    return turns_by_id


def make_messages_df(spark, conversations):
    rows = [
        (conv_id, *row, "clash")
        for conv_id, turns in conversations.items()
        for row in turns
    ]
    return table(
        spark, f"{SCHEMA}, segment string", random.Random(0).sample(rows, len(rows))
    )


def test_min_cost_edits_match_brute_force_including_tie_breaks():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "-": "user"}
    sequences = (
        sequence for size in range(1, 5) for sequence in product("suaUo-", repeat=size)
    )
    for kinds in map("".join, sequences):
        faults = [{"U": "truncated", "-": "blank"}.get(kind) for kind in kinds]
        messages = [
            (roles[kind.lower()], "text", fault) for kind, fault in zip(kinds, faults)
        ]
        cost, edits = edit_paths.find_min_cost_edits(kinds)
        expected = min(enumerate_edit_scripts(messages, budget=cost))
        assert (cost, "".join(edit.initial for edit in edits)) == expected[:2]
        assert find_best_edit_script(messages) == expected


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Is the depot open?"),
        (2, "user", "Is the depot open?"),
        (4, "user", "Until five"),
        (5, "assistant", " "),
        (6, "user", "Thanks!"),
        (7, "assistant", "Welcome."),
        (8, "user", "Bye!"),
    ]
    segments_df = repair_conversations(
        table(spark, SCHEMA, [(7, *turn) for turn in turns])
    )
    assert collect_tuples(build_repair_report(segments_df)) == [
        (7, 1, 1, 1, 1, 2, 11, "KKDRDKKKI")
    ]
    assert [row[1:] for row in sort_rows(get_repaired_messages(segments_df))] == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Is the depot open?", "K", 1),
        (2, "assistant", "Until five", "R", 4),
        (3, "user", "Thanks!", "K", 6),
        (4, "assistant", "Welcome.", "K", 7),
        (5, "user", "Bye!", "K", 8),
        (6, "assistant", "", "I", None),
    ]


def test_reports_and_digests_match_python_reference(spark, conversations):
    expected = [
        (conv_id, *expected_audit(turns)) for conv_id, turns in conversations.items()
    ]
    actual_df = audit_conversations(make_messages_df(spark, conversations))
    assert sort_rows(actual_df) == sort_rows(expected)


def test_results_are_independent_of_segment_size(spark, conversations):
    segments_df = materialize(
        repair_conversations(make_messages_df(spark, conversations), segment_messages=7)
    )
    assert segments_df.filter("length(translate(audit, 'I', '')) > 7").isEmpty()
    expected_reports = [
        (conv_id, *expected_audit(turns)[:-1])
        for conv_id, turns in conversations.items()
    ]
    assert sort_rows(build_repair_report(segments_df)) == sort_rows(expected_reports)

    expected_messages = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(find_best_edit_script(label_faults(turns))[2])
    ]
    actual_df = get_repaired_messages(segments_df).select(
        "conv_id", "turn", "role", "text"
    )
    assert sort_rows(actual_df) == sort_rows(expected_messages)


def test_short_conversations_are_shuffled_once(spark):
    segments_df = repair_conversations(
        table(spark, SCHEMA, [(1, 0, "user", "Hi.")] * 2)
    )
    assert get_physical_plan(get_repaired_messages(segments_df)).count("Exchange") == 1


def test_empty_input_returns_no_rows_and_gap_count_overflow_returns_null(spark):
    assert collect_tuples(audit_conversations(table(spark, SCHEMA, []))) == []
    overflow_rows = [
        (1, -(2**63), "user", "Hi."),
        (1, 2**63 - 1, "assistant", "Hello."),
    ]
    report_df = build_repair_report(
        repair_conversations(table(spark, SCHEMA, overflow_rows))
    )
    assert collect_tuples(report_df) == [(1, None, 0, 0, 0, 0, 0, "KK")]
