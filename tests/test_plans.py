"""Tests for the physical plan properties that let jobs scale to large tables."""

import re
from datetime import date

import pytest

from tests.datasets import MINIMAL_TABLES, log_rows, write_tables
from tests.support import (
    get_physical_plan,
    rows_scanned,
    disable_broadcast_joins,
)
from waybill.operators import joins
from waybill.plans import lifecycle
from waybill.plans.exploration import breakdowns, listings
from waybill.plans.maintenance.backfill import REQUIRED_DIMENSIONS, backfill_daily_fact
from waybill.plans.operations import couriers, customers, flow
from waybill.plans.quality import audits, profiles
from waybill.plans.reports import demand, incidents, performance
from waybill.plans.warehouse.refresh import load_tables
from waybill.runtime import session_settings

JOINING_JOBS = [
    audits.join_row_audit,
    audits.service_dropout_reconciliation,
    couriers.courier_occupancy,
    couriers.courier_shifts,
    couriers.usual_deliveries,
    customers.location_rollup,
    demand.top_site_per_customer_by_service,
    flow.incident_status_as_of,
    incidents.incident_frequency,
    listings.billing_sequence,
    listings.status_extract,
    profiles.longest_history,
    performance.phase_bottlenecks,
]
SINGLE_SCAN_JOBS = [
    couriers.courier_occupancy,
    demand.customer_monthly_demand,
    demand.customer_site_demand,
    demand.demand_by_hour,
    demand.demand_by_month,
    demand.demand_by_weekday,
    demand.top_site_per_customer,
    flow.started_versus_closed,
    flow.status_transitions,
    listings.billing_sequence,
    listings.flat_demand,
    profiles.value_distribution,
]
NUM_LOG_ROWS = 50_000


@pytest.fixture
def salting(monkeypatch):
    """Sample every row and force key salting even on small tables."""
    monkeypatch.setattr(joins, "CENSUS_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 1000)


@pytest.fixture(scope="module")
def long_log(tmp_path_factory):
    """Write a source whose log is far larger than all other and intermediate tables combined."""
    log = log_rows(1, "1@08:00:00, 2@08:05:00") * (NUM_LOG_ROWS // 2) + log_rows(
        1, "6@09:00:00"
    )
    source_dir = tmp_path_factory.mktemp("long-log")
    return write_tables(
        source_dir, status_log=log, services=[(1, 1, 1, 1)], **MINIMAL_TABLES
    )


@pytest.mark.parametrize("job", SINGLE_SCAN_JOBS, ids=lambda job: job.__name__)
def test_job_scans_log_once_without_broadcast_joins(spark, long_log, job):
    with disable_broadcast_joins(spark), rows_scanned(spark) as stages:
        assert job(spark, long_log).collect()
    assert sum(stages) // NUM_LOG_ROWS == 1


def test_backfill_scans_log_once(spark, long_log, tmp_path):
    warehouse = load_tables(spark, long_log, REQUIRED_DIMENSIONS, audited=False)
    for since in (None, date(2024, 1, 1)):
        with disable_broadcast_joins(spark), rows_scanned(spark) as stages:
            assert backfill_daily_fact(
                warehouse, long_log, f"{tmp_path}/daily", since
            ).collect()
        assert sum(stages) // NUM_LOG_ROWS == 1


def test_log_filters_are_pushed_down_through_salted_join(
    spark, awkward, salting, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        flow, "materialize", lambda df: plans.append(get_physical_plan(df)) or df
    )
    with disable_broadcast_joins(spark), session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ):
        flow.incident_status_as_of(spark, awkward)
    assert "_salt" in plans[0] and re.search(
        r"PushedFilters: \[[^\]]*In\(status_id", plans[0]
    )


def test_phase_durations_use_one_log_scan_partial_aggregation_and_one_shuffle(
    spark, sample
):
    plan = get_physical_plan(lifecycle.phase_durations(spark, sample))
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan and "logged_at" not in plan and "Sort" not in plan


def test_demand_pushes_down_start_status_filter(spark, sample):
    plan = get_physical_plan(demand.demand_by_month(spark, sample))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status", plan)


def test_limits_are_applied_before_shuffle(spark, sample):
    group_limit_plan = get_physical_plan(profiles.spot_check_services(spark, sample))
    assert re.search("WindowGroupLimit.*Partial", group_limit_plan)
    assert "TakeOrderedAndProject" in get_physical_plan(
        flow.slowest_services(spark, sample)
    )


def test_top_rank_is_lazy_and_applies_group_limit_before_shuffle(spark, sample):
    with disable_broadcast_joins(spark), rows_scanned(spark) as stages:
        plan = get_physical_plan(breakdowns.main_courier_per_site(spark, sample))
    assert not stages and plan.count("FileScan") == 1
    assert re.search("WindowGroupLimit.* rank.*Partial", plan)
