"""Test the temporal URL list join against a per-capture reference. All hosts are fictional."""

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tests.llm.corpora import collect_sorted_records, uses_python_udf, table
from tests.support import sort_rows, disable_broadcast_joins
from waybill.llm.url_lists import (
    ACTIONS,
    canonicalize_url,
    flag_blocked_captures,
    build_validity_intervals,
)

ENTRIES_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def at(step: int) -> datetime:
    """Return a timestamp on a 20-minute grid that spans the session time zone's DST gap."""
    return datetime(2024, 3, 10) + timedelta(minutes=20 * step)


def test_canonicalizes_urls(spark):
    expected = {
        " HTTPS://user:pw@WWW.Example.org.:8080/A//b/?q=/x#top": "www.example.org/a/b",
        "example.org/a/./b/../%43+d": "example.org/a/c+d",
        "http://example.org/../../100%": "example.org/100%",
        "//[::1]:80/x": "[::1]/x",
        "http://example.org?next=a@evil.example": "example.org",
        "http://ev%69l%2Eexample/": "evil.example",
        "http://evil.example\\@good.example/x": "evil.example/@good.example/x",
        "http:\\\\ev\til。example\\a": "evil.example/a",
        "http://good.example%2F.evil.example/": "good.example%2f.evil.example",
        "http:///nothing": None,
        "": None,
        None: None,
    }
    urls_df = table(spark, "url string", zip(expected))
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a.test", "block", None, None),
        ("A.test/", "remove", at(1), None),
        ("a.test", "allow", at(2), None),
        ("a.test", "block", at(2), at(3)),
        ("a.test", "allow", at(5), at(9)),
        ("a.test", "block", at(6), None),
        ("a.test", "unknown", at(7), None),
        (None, "block", at(1), None),
    ]
    assert sort_rows(
        build_validity_intervals(table(spark, ENTRIES_SCHEMA, entries))
    ) == [
        ("a.test", "allow", at(5), at(6)),
        ("a.test", "block", at(2), at(3)),
        ("a.test", "block", at(6), None),
        ("a.test", "block", None, at(1)),
    ]


def test_flags_captures_using_entries_valid_at_fetch_time(spark):
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "ba.test", "test"]
    paths = ["", "/p", "/p/q", "/pq", "/p/q/r"]

    def random_timestamp():
        return rng.choice([None, *map(at, range(14))])

    entries = [
        (
            rng.choice(hosts) + rng.choice(paths[:3]),
            rng.choice(ACTIONS),
            random_timestamp(),
            expiry,
        )
        for expiry in [None] * 20 + [random_timestamp() for _ in range(25)]
    ]
    visits = [
        (rng.choice(hosts), rng.choice(paths), random_timestamp()) for _ in range(400)
    ]
    visits += [("x.a.test", "/p", at(7))] * 200

    def find_expected_match(host: str, path: str, time: datetime) -> tuple:
        matches = []
        for pattern in {entry[0] for entry in entries}:
            domain, slash, prefix = pattern.partition("/")
            changes = [
                (
                    start or datetime.min,
                    ACTIONS.index(action),
                    end or datetime.max,
                    action,
                )
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern and (start or datetime.min) <= time
            ]
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{slash}{prefix}/"
            )
            if (
                is_match
                and changes
                and max(changes)[3] != "remove"
                and time < max(changes)[2]
            ):
                matches.append((len(domain), len(prefix), pattern, max(changes)[3]))
        return max(matches)[2:] if matches else (None, None)

    captures = [
        (n, f"https://{host}{path}", time)
        for n, (host, path, time) in enumerate(visits)
    ]
    with disable_broadcast_joins(spark):
        flagged_df = flag_blocked_captures(
            table(spark, CAPTURES_SCHEMA, captures),
            table(spark, ENTRIES_SCHEMA, entries),
        )
        rows = collect_sorted_records(flagged_df, "page_id")
    expected = [
        find_expected_match(host, path, time or at(1000)) for host, path, time in visits
    ]
    assert [(row["pattern"], row["action"]) for row in rows] == expected
    assert [row["blocked"] for row in rows] == [
        action == "block" for _, action in expected
    ]
    assert {action for _, action in expected} == {"block", "allow", None}
    assert not uses_python_udf(flagged_df)


def test_handles_edge_case_rows_column_collisions_and_empty_inputs(spark):
    long_url = "http://" + "x." * 2000 + "a.test" + "/p" * 2000
    rows = [
        (None, None, None, "kept"),
        (1, "", at(1)),
        *[(2, long_url, at(1), "kept", 5)] * 2,
    ]
    captures_df = table(spark, f"{CAPTURES_SCHEMA}, time string, blocked int", rows)
    entries_df = table(spark, ENTRIES_SCHEMA, [("a.test/p", "block", at(1))]).drop(
        "expires_at"
    )
    flagged_df = flag_blocked_captures(captures_df, entries_df).select(
        "page_id", "time", "blocked"
    )
    assert sort_rows(flagged_df) == [
        (1, None, False),
        *[(2, "kept", True)] * 2,
        (None, "kept", False),
    ]
    assert [
        row.blocked
        for row in flag_blocked_captures(captures_df, entries_df.limit(0)).collect()
    ] == [False] * 4
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
