"""Tests for service milestones, durations and reports, checked against hand-computed values."""

import pytest

from tests.datasets import MINIMAL_TABLES, log_rows, write_tables
from tests.support import sort_rows, collect_tuples
from waybill.plans.lifecycle import DURATIONS, service_lifecycles
from waybill.plans.quality.audits import (
    milestone_completeness,
    sequence_violations,
    service_dropout_reconciliation,
)
from waybill.plans.quality.profiles import repeated_statuses, value_distribution
from waybill.plans.reports.performance import end_to_end_time, phase_bottlenecks

# Maps each service ID to its events, the expected assignment, incident, pickup, delivery and
# closing durations in seconds, and the expected incident count.
CASES = {
    101: (
        "1@08:00:00, 2@08:10:00, 4@08:30:00, 5@09:00:00, 6@09:05:00",
        600,
        None,
        1200,
        1800,
        300,
        0,
    ),
    102: (
        "1@10:00:00, 2@10:05:00, 3@10:10:00, 3@10:25:00, 4@10:40:00, 5@11:00:00",
        300,
        900,
        900,
        1200,
        None,
        2,
    ),
    103: (
        "1@12:00:00.9, 2@12:00:02.1, 2@12:30:00, 3@24:00:00",
        2,
        None,
        None,
        None,
        None,
        1,
    ),
    104: ("1@18:00:00, 2@17:45:00", 900, None, None, None, None, 0),
    105: ("1@05:59:59, 3@06:30:00", None, 0, None, None, None, 1),
    106: (
        "2@09:00:00, 4@09:20:00, 5@09:50:00, 6@10:00:00",
        None,
        None,
        1200,
        1800,
        600,
        0,
    ),
    107: (
        "1@06:00:00, 2@06:00:00, 4@2024-03-09 09:04:05",
        0,
        None,
        443_045,
        None,
        None,
        0,
    ),
    108: (
        "1@13:00:00, 2@13:10:00, 4@13:20:00, 3@14:00:00, 5@14:30:00",
        600,
        0,
        2400,
        4200,
        None,
        1,
    ),
    109: ("1@2025-01-02 08:00:00", None, None, None, None, None, 0),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write CASES, an unlogged service, one with only an unknown status, and an orphan log row."""
    events = {
        **{key: case[0] for key, case in CASES.items()},
        111: "9@08:00:00",
        999: "1@08:00:00",
    }
    return write_tables(
        tmp_path_factory.mktemp("lifecycle"),
        status_log=[row for key in events for row in log_rows(key, events[key])],
        services=[(key, 1, None if key == 105 else 1, 1) for key in range(101, 112)],
        **MINIMAL_TABLES,
    )


def test_durations_and_incident_counts(spark, source):
    df = service_lifecycles(spark, source).select(
        "service_id", *DURATIONS, "incident_count"
    )
    assert sort_rows(df) == [(key, *case[1:]) for key, case in CASES.items()]


def test_phase_bottlenecks_are_sorted_slowest_first(spark, source):
    assert collect_tuples(phase_bottlenecks(spark, source)) == [
        ("Recogida", 5, 1495.82, 24.93, 15.00, 7384.08, 20.00),
        ("Entrega", 4, 37.50, 0.63, 20.00, 70.00, 30.00),
        ("Asignación", 5, 8.01, 0.13, 0.03, 15.00, 10.00),
        ("Cierre", 2, 7.50, 0.13, 5.00, 10.00, 7.50),
    ]


def test_closed_service_without_start_is_counted_but_excluded_from_durations(
    spark, source
):
    assert collect_tuples(end_to_end_time(spark, source)) == [
        (2, 65.0, 1.08, 0.05, 1.08, 1.08)
    ]


def test_sequence_violations_flag_only_out_of_order_adjacent_milestones(spark, source):
    assert [row[:3] for row in collect_tuples(sequence_violations(spark, source))] == [
        (104, "started", "assigned")
    ]


def test_milestones_are_counted_in_lifecycle_order(spark, source):
    assert [
        row[:2] for row in collect_tuples(milestone_completeness(spark, source))
    ] == [
        ("started", 8),
        ("assigned", 7),
        ("incident", 3),
        ("picked_up", 5),
        ("delivered", 4),
        ("closed", 2),
    ]


def test_distributions_sort_numerically_not_lexicographically(spark, make_source):
    log = log_rows(1, "10@08:00:00, 2@08:00:00, -1@08:00:00") * 2
    source = make_source(status_log=log, services=[(1,)])
    actual = [
        row[1]
        for row in collect_tuples(value_distribution(spark, source))
        if row[0] == "status_id"
    ]
    assert actual == ["-1", "2", "10"]
    assert collect_tuples(repeated_statuses(spark, source)) == [
        (-1, 1),
        (2, 1),
        (10, 1),
    ]


def test_reconciliation_assigns_one_outcome_per_service(spark, source):
    rows = (
        service_dropout_reconciliation(spark, source)
        .filter("link_mode = 'service'")
        .collect()
    )
    assert {row.outcome: row.services for row in rows if row.services} == {
        "not_logged": 2,
        "never_started": 1,
        "outside_calendar": 1,
        "no_courier": 1,
        "loaded": 6,
    }
