"""Tests for coverage of overlapping intervals, checked against a per-second brute-force count."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np

from tests.datasets import log_rows
from tests.support import make_df, collect_tuples
from waybill.operators.intervals import compute_coverage_by_week_hour
from waybill.plans.operations.couriers import courier_occupancy


def test_coverage_matches_brute_force_count(spark):
    rng = random.Random(0)
    lengths = [-5, 0, 1, 59, 3600, 7201, 90_000, 700_000]
    starts = [rng.choice([1, 3600]) * rng.randint(-200, 200) for _ in range(60)]
    intervals = [
        (n % 2 or None, n % 6, ts, ts + rng.choice(lengths))
        for n, ts in enumerate(starts)
    ]
    seconds = defaultdict(list)
    for group, owner, start, end in intervals:
        seconds[group, owner].append(np.arange(start, end))
    expected = Counter()
    for (group, _), arrays in seconds.items():
        for hour, count in zip(
            *np.unique_counts(np.unique(np.concatenate(arrays)) // 3600)
        ):
            hour_start = datetime(1970, 1, 1) + timedelta(hours=int(hour))
            expected[group, 24 * hour_start.weekday() + hour_start.hour] += count

    df = make_df(
        spark,
        "g int, owner int, start bigint, end bigint",
        [*intervals, (1, 1, None, 5)],
    )
    actual = collect_tuples(compute_coverage_by_week_hour(df, ["owner"], ["g"]))
    assert len(actual) == 2 * 168
    assert {(group, hour): count for group, hour, count in actual if count} == expected


def test_occupancy_merges_overlaps_and_includes_busy_hours_outside_employment(
    spark, make_source
):
    monday = date(2024, 3, 4)
    logs = {
        1: "2@08:30:00, 5@09:15:00",
        2: "2@08:45:00, 5@09:30:00",
        3: "2@08:00:00, 5@08:06:00",
    }
    source = make_source(
        status_log=[
            row for key, events in logs.items() for row in log_rows(key, events)
        ],
        services=[(1, 1, 1), (2, 1, 1), (3, 1, 2)],
        couriers=[
            (1, None, None, 7),
            (2, None, date(2024, 3, 3), 7),
            (3, monday, date.min, None),
        ],
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(courier_occupancy(spark, source, monday, monday))
    }
    assert len(actual) == 2 * 168
    assert [actual[7, 0, hour] for hour in (8, 9, 10)] == [
        (2, 2160, 0.3),
        (1, 1800, 0.5),
        (1, 0, 0),
    ]
    assert actual[7, 1, 8] == actual[None, 0, 8] == (0, 0, None)
