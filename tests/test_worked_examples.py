"""Tests for ties, boundaries and nulls in the analyses, using hand-computed expected results."""

from datetime import date, datetime

from tests.datasets import MINIMAL_TABLES, log_rows
from tests.support import sort_rows, collect_tuples
from waybill.plans import offline
from waybill.plans.exploration import intake, timings
from waybill.plans.operations import customers, flow
from waybill.plans.quality import profiles


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2024-03-04 {time}")


def log(events: dict[int | None, str]) -> list[tuple]:
    return [
        row for service_id, spec in events.items() for row in log_rows(service_id, spec)
    ]


def test_fractional_seconds_are_truncated_before_subtraction(spark, make_source):
    reports = {1: "07:59:58.900", 2: "08:00:02.900"}
    source = make_source(
        services=[(1,), (2,)],
        status_log=log({1: "3@08:00:00.100", 2: "3@08:00:00"}),
        incidents=[
            {"service_id": key, "occurred_at": at(time)}
            for key, time in reports.items()
        ],
    )
    assert sort_rows(intake.incident_report_gaps(spark, source)) == [(1, 2), (2, 2)]


def test_service_levels_and_turnaround_use_signed_durations(spark, make_source):
    events = {
        1: "1@10:00:00, 2@09:00:00, 5@09:30:00",
        2: "1@10:00:00, 2@10:30:00.999, 5@10:00:18",
        3: "1@10:00:00, 2@10:30:01, 5@09:59:42",
    }
    source = make_source(
        services=[(key, key) for key in events], status_log=log(events)
    )
    service_levels_df = timings.customer_service_levels(spark, source).select(
        "customer_id", "assigned_in_time"
    )
    assert sort_rows(service_levels_df) == [(1, 1), (2, 1), (3, 0)]
    assert sort_rows(timings.customer_turnaround(spark, source)) == [
        (1, 1, -0.5),
        (2, 1, 0.01),
        (3, 1, -0.01),
    ]


def test_transitions_deduplicate_events_and_break_ties_by_status_code(
    spark, make_source
):
    events = {
        1: "2@08:00:00, 1@08:00:00, 1@08:00:00.5, 2@2024-03-06 08:00:00, 7@09:00:00, 4@bad",
        2: "1@08:00:00, 2@08:00:03",
        9: "1@08:00:00, 6@09:00:00",
    }
    source = make_source(services=[(1,), (2,)], status_log=log(events))
    assert sort_rows(flow.status_transitions(spark, source)) == [
        (1, 2, 2, 2, 1.5, 3),
        (2, 2, 1, 1, 172_800.0, 172_800),
    ]


def test_incident_as_of_join_picks_highest_status_code_in_latest_second(
    spark, make_source
):
    reports = [
        (1, at("07:59:59.999")),
        (1, at("08:00:00")),
        (1, at("09:00:05.900")),
        (1, None),
        (None, at("09:00:00")),
    ]
    source = make_source(
        status_log=log(
            {
                1: "4@08:00:00.900, 2@08:00:00, 3@08:30:00, 5@09:00:06",
                None: "1@08:00:00",
            }
        ),
        incidents=[
            {
                "incident_id": incident_id,
                "service_id": service_id,
                "occurred_at": occurred_at,
            }
            for incident_id, (service_id, occurred_at) in enumerate(reports)
        ],
    )
    assert [
        row[2:] for row in sort_rows(flow.incident_status_as_of(spark, source))
    ] == [
        (None, None, None),
        (4, at("08:00:00"), 0),
        (4, at("08:00:00"), 3605),
        (None, None, None),
        (None, None, None),
    ]


def test_backlog_counts_furthest_stage_reached_by_end_of_day(spark, make_source):
    events = {
        1: "1@2022-12-30 08:00:00",
        2: "1@23:59:59, 2@2024-03-05 00:00:00, 6@2024-03-06 00:00:00",
        3: "5@08:00:00, 1@2024-03-06 08:00:00",
        4: "3@08:00:00",
    }
    source = make_source(services=list(zip(events)), status_log=log(events))
    backlog_df = flow.open_backlog_daily(
        spark, source, date(2024, 3, 3), date(2024, 3, 6)
    )
    assert [row[1:] for row in sort_rows(backlog_df)] == [
        (1, 0, 0, 0, 1),
        (2, 0, 0, 1, 3),
        (1, 1, 0, 1, 3),
        (1, 0, 0, 1, 2),
    ]


def test_rollup_separates_same_name_sites_and_counts_distinct_customers(
    spark, make_source
):
    events = {
        1: "1@08:00:00, 3@bad, 4@09:00:00, 5@09:10:00",
        2: "1@08:00:00, 4@09:00:00, 5@09:00:00",
        3: "1@2022-12-31 08:00:00",
    }
    source = make_source(
        **{**MINIMAL_TABLES, "sites": [(1, "Same", "", 1), (2, "Same", "", 1)]},
        services=[(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 1, 1)],
        status_log=log(events),
    )
    assert sort_rows(customers.location_rollup(spark, source)) == [
        ("city", 1, "Capital", 2, 1, 1, 10.0),
        ("department", 1, "Centro", 2, 1, 1, 10.0),
        ("site", 1, "Same", 1, 1, 1, 10.0),
        ("site", 2, "Same", 1, 1, 0, None),
        ("total", None, None, 2, 1, 1, 10.0),
    ]


def test_delay_on_bucket_boundary_falls_in_next_bucket(spark, make_source):
    events = "1@12:00:01, 1@12:00:00, 9@11:59:01, 1@11:59:00, 1@11:00:00, "
    events += "1@2024-02-26 12:00:00, 1@24:00:00"
    source = make_source(
        status_log=log_rows(None, events, logged_at="2024-03-04 12:00:00.900")
    )
    assert {
        row[1]: row[2:]
        for row in collect_tuples(profiles.late_arrival_profile(spark, source))
    } == {
        "early": (1, -1),
        "minute": (2, 59),
        "hour": (1, 60),
        "day": (1, 3600),
        "later": (1, 604_800),
        "untimed": (1, None),
    }


def test_service_with_only_unknown_status_codes_has_no_incident_count(
    spark, make_source
):
    source = make_source(
        services=[(1,), (2,), (3,)],
        status_log=[
            *log({1: "3@bad, 3@bad, 10@bad", 2: "1@bad", 3: "9@bad", 4: "3@bad"}),
            (1, None),
        ],
        couriers=[{"active": True}, {"active": None}],
    )
    assert collect_tuples(profiles.value_distribution(spark, source)) == [
        ("active", "true", 1),
        ("incident_count", "0", 1),
        ("incident_count", "2", 1),
        *(
            ("status_id", code, count)
            for code, count in (("1", 1), ("3", 2), ("9", 1), ("10", 1))
        ),
    ]


def test_sector_edit_applies_from_effective_timestamp_inclusive(spark, make_source):
    source = make_source(
        customers=[{"customer_id": 1, "sector": "old"}],
        customer_edits=[
            {
                "edit_id": 1,
                "effective_at": at("09:00:00"),
                "customer_id": 1,
                "sector": "new",
            }
        ],
        services=[(1, 1), (2, 1), (3, None)],
        status_log=log({1: "1@08:59:59", 2: "1@09:00:00", 3: "1@09:00:00"}),
    )
    assert [
        row[1:] for row in sort_rows(customers.demand_by_sector(spark, source))
    ] == [
        ("new", 1),
        ("old", 1),
        (None, 1),
    ]


def test_retention_uses_calendar_months(spark, make_source):
    days = {
        1: "2023-12-31",
        2: "2024-01-01",
        3: "2024-01-31",
        4: "2023-12-01",
        5: "2023-12-01",
    }
    source = make_source(
        services=[(1, 1), (2, 1), (3, 1), (4, 2), (5, None)],
        status_log=log({key: f"1@{day} 08:00:00" for key, day in days.items()}),
    )
    assert sort_rows(customers.customer_retention(spark, source)) == [
        (date(2023, 12, 1), 0, 2, 100.0),
        (date(2023, 12, 1), 1, 1, 50.0),
    ]


def test_uploads_count_as_log_rows(spark, make_source):
    # Synthetic upload lines; the last two are deliberately invalid.
    lines = [
        "1,1,2024-03-04,07:00:00.5",
        *["1,3,2024-03-04,09:00:00"] * 2,
        "2,6,2024-03-04,10:00:00",
        "1,1,2024-03-04,24:00:00",
        "1,9,2024-03-04,06:00:00",
    ]
    source = make_source(
        services=[(1,), (2,), (3,)],
        status_log=log({1: "1@08:00:00, 3@09:00:00", 3: "1@08:00:00"}),
        status_uploads=list(enumerate(lines)),
    )
    df = offline.milestones_with_uploads(spark, source)
    assert sort_rows(df.select("service_id", "started_at", *df.columns[-3:])) == [
        (1, at("07:00:00"), 3, 3, 2),
        (2, None, 0, 1, 0),
        (3, at("08:00:00"), 0, 0, 0),
    ]
