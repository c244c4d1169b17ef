"""Test exploratory listings and breakdowns on a small dataset against hand-computed results.

All names and upload lines are synthetic; one upload line is deliberately malformed.
"""

from datetime import date, datetime

import pytest

from tests.datasets import MINIMAL_TABLES, log_rows, write_tables
from tests.support import sort_rows
from waybill.plans.exploration import breakdowns, intake, listings, timings
from waybill.plans.quality import audits

MARCH = date(2024, 3, 1)
MONDAY = date(2024, 3, 4)
APRIL = date(2024, 4, 1)
UNSPECIFIED_LABEL = "No especificado"


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"{MONDAY} {time}")


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    event_specs = {
        1: "1@05:59:59, 1@05:59:59.5, 2@06:00:00, 4@06:00:00, 5@06:10:00, 6@07:00:00",
        2: f"1@2024-03-31 23:59:59, 2@{APRIL} 00:00:00, 4@{APRIL} 05:59:59, 5@{APRIL} 05:58:29",
        3: "1@12:00:00, 3@bad, 6@07:00:00",
        9: "1@08:00:00",
    }
    uploads = [
        "3,1,{},11:00:00.5",
        "1,1,{},05:59:59",
        "3,2,{},12:30:00",
        "x, 1.0 ,{},08:00:00",
    ]
    tables = {
        "status_log": [
            row for key, spec in event_specs.items() for row in log_rows(key, spec)
        ],
        "services": [(1, 1, 1, 1), (2, 1, 2, 1), (3, 5, 1, 2), (4,)],
        "couriers": [
            (1, MONDAY, None, 1, True),
            (2, None, date(2024, 3, 31), None, False),
        ],
        "sites": [(1, "Principal", "", 1), (2, " ", None, 9)],
        "incidents": [
            (1, at("23:59:59.900"), None, 1, None, 3),
            (2, at("23:59:59.900"), None, 1, None, 3),
            (3, datetime(2024, 3, 5), None, 2),
            (4, None, None, None, None, 1),
        ],
        "status_uploads": [(n, line.format(MONDAY)) for n, line in enumerate(uploads)],
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), **{**MINIMAL_TABLES, **tables})


EXPECTED = {
    audits.duplicate_incident_reports: [(2, 3, 1)],
    breakdowns.courier_reach: [(1, 2, 2), (2, 1, 1)],
    breakdowns.customer_courier_volumes: [
        (1, 1, 1),
        (1, 2, 1),
        (5, 1, 1),
        (None, None, 1),
    ],
    breakdowns.customer_shares: [(1, 2, 50.0), (5, 1, 25.0), (None, 1, 25.0)],
    breakdowns.daily_incident_reports: [(MONDAY, 2), (date(2024, 3, 5), 1), (None, 1)],
    breakdowns.daily_requests: [
        (MONDAY, 2, 2024, 3, 4, 0),
        (date(2024, 3, 31), 1, 2024, 3, 31, 6),
    ],
    breakdowns.incident_type_mix: [
        (MARCH, 1, 2, 66.67),
        (MARCH, 2, 1, 33.33),
        (None, None, 1, 100.0),
    ],
    breakdowns.lifecycle_paths: [
        ("closed > started", 2, "closed", "started", 1),
        ("started > assigned > delivered > picked_up", 4, "started", "picked_up", 1),
        (
            "started > assigned > picked_up > delivered > closed",
            5,
            "started",
            "closed",
            1,
        ),
    ],
    breakdowns.main_courier_per_site: [(1, 1, 1), (1, 2, 1), (2, 1, 1)],
    breakdowns.monthly_completion: [(MARCH, 3, 2, "66.67%")],
    breakdowns.seasonal_week: [("Marzo", "Domingo", 1), ("Marzo", "Lunes", 2)],
    breakdowns.statuses_by_hour: [
        (0, 2, 1),
        (5, 1, 2),
        (5, 4, 1),
        (5, 5, 1),
        (6, 2, 1),
        (6, 4, 1),
        (6, 5, 1),
        (7, 6, 2),
        (8, 1, 1),
        (12, 1, 1),
        (23, 1, 1),
    ],
    intake.incident_count_mismatches: [(1, 0, 1), (3, 1, 2)],
    intake.incident_signals: [
        ("log", 3, None),
        ("report", 1, None),
        *[("report", 3, at("23:59:59.900"))] * 2,
        ("report", None, datetime(2024, 3, 5)),
    ],
    intake.milestones_from_uploads: [
        (3, 1, at("11:00:00"), at("12:00:00")),
        (3, 2, at("12:30:00"), None),
    ],
    intake.resent_events: [(1, 1, MONDAY, "05:59:59", 2, at("23:00:00"))],
    intake.unreadable_upload_ids: [("service_id", "x", 1), ("status_id", "1.0", 1)],
    intake.uploads_as_log_rows: [
        (1, 1, MONDAY, "05:59:59", None),
        (3, 1, MONDAY, "11:00:00", None),
        (3, 2, MONDAY, "12:30:00", None),
    ],
    listings.billing_sequence: [(1, 1, 1, at("07:00:00")), (2, 3, 5, at("07:00:00"))],
    listings.customer_contacts: [(1, "Uno", None, None, None)],
    listings.flat_demand: [
        (1, MONDAY, "Uno", None, "Principal", "Capital"),
        (2, date(2024, 3, 31), "Uno", None, "Principal", "Capital"),
    ],
    listings.named_services: [
        (1, 1, "Uno", 1, "Principal"),
        (2, 1, "Uno", 1, "Principal"),
        (3, 5, None, 2, " "),
        (4, None, None, None, None),
    ],
    listings.service_dimension_keys: [
        (1, 1, 1, 1),
        (2, 1, 2, 1),
        (3, None, 1, None),
        (4, None, None, None),
    ],
    listings.service_states: [
        (1, "closed"),
        (2, "delivered"),
        (3, "closed"),
        (4, "unknown"),
    ],
    listings.services_outside_employment: [
        (2, 2, datetime(2024, 4, 1), None, date(2024, 3, 31))
    ],
    listings.site_directory: [
        (1, "Principal", UNSPECIFIED_LABEL, "Capital"),
        (2, " ", UNSPECIFIED_LABEL, UNSPECIFIED_LABEL),
    ],
    timings.courier_timesheet: [(1, MARCH, 1, "00:10:00"), (2, APRIL, 2, "00:01:30")],
    timings.delivery_by_day_period: [("Madrugada", 1, 90.0), ("Mañana", 1, 600.0)],
    timings.monthly_phase_quartiles: [
        (MARCH, "Asignación", 2, 1.0, 1.0, 1.0),
        (MARCH, "Cierre", 1, 3000.0, 3000.0, 3000.0),
        (MARCH, "Entrega", 2, 217.5, 345.0, 472.5),
        (MARCH, "Recogida", 1, 21_599.0, 21_599.0, 21_599.0),
    ],
    timings.reversed_deliveries: [(2, 1, -1.5)],
    timings.site_delivery_times: [(1, 2, 345.0, 90, 600)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, source, job):
    assert sort_rows(job(spark, source)) == EXPECTED[job]


def test_employment_date_range_is_inclusive(spark, source):
    def get_employed_ids(day: date) -> list[int]:
        return [
            row[0] for row in sort_rows(listings.courier_roster(spark, source, day))
        ]

    days = (date(2024, 3, 3), MONDAY, date(2024, 3, 31), APRIL)
    assert list(map(get_employed_ids, days)) == [[2], [1, 2], [1, 2], [1]]


def test_slow_delivery_threshold_is_multiple_of_site_mean(spark, source):
    assert sort_rows(timings.slow_for_their_site(spark, source, 1.5)) == [
        (1, 1, 600, 345.0)
    ]
    assert sort_rows(timings.slow_for_their_site(spark, source)) == []


def test_status_extract_keeps_invalid_times_and_drops_unknown_services(spark, source):
    assert sort_rows(
        listings.status_extract(spark, source).filter("service_id > 2")
    ) == [
        (3, 5, 1, status_id, MONDAY, time)
        for status_id, time in ((1, "12:00:00"), (3, "bad"), (6, "07:00:00"))
    ]
