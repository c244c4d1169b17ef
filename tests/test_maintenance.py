"""Tests for incremental merges, backfills and customer edits."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.datasets import MINIMAL_TABLES, log_rows
from tests.support import get_file_mtimes, sort_rows, collect_tuples
from waybill.plans.lifecycle import MEASURES, service_lifecycles
from waybill.plans.maintenance.backfill import REQUIRED_DIMENSIONS, backfill_daily_fact
from waybill.plans.maintenance.customers import dim_customer_history, upsert_customers
from waybill.plans.maintenance.side_tables import archive_log_load
from waybill.plans.maintenance.snapshot import get_applied_batches, merge_log_batch
from waybill.plans.warehouse.refresh import load_tables
from waybill.sources.files import Journal
from waybill.sources.operational import open_source
from waybill.sources.tables import StoredTable

LOADED = date(2025, 2, 1)
EDITED = date(2025, 2, 2)


def customer(customer_id: int, name: str | None, **fields) -> dict:
    return {"customer_id": customer_id, "customer_name": name, **fields}


def edit(edit_id: int, day: int, customer_id: int, name: str | None, **fields) -> dict:
    return customer(
        customer_id,
        name,
        edit_id=edit_id,
        effective_at=datetime(2024, 1, day),
        **fields,
    )


def test_out_of_order_and_retried_batch_merges_match_full_recompute(
    spark, awkward, tmp_path, monkeypatch
):
    tables = open_source(spark, awkward)
    target = StoredTable(spark, str(tmp_path))

    def merge_batch(batch_id: int) -> bool:
        log_df = tables["status_log"].filter(
            pmod(F.hash("logged_at"), lit(3)) == batch_id
        )
        return merge_log_batch(target, log_df, tables["services"], batch_id)

    def raise_interrupted(*_):
        raise InterruptedError

    assert merge_batch(2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", raise_interrupted)
        merge_batch(0)
    assert [merge_batch(batch_id) for batch_id in (0, 2, 1, 0)] == [
        True,
        False,
        True,
        False,
    ]

    assert get_applied_batches(target) == [2, 0, 1]
    expected_df = service_lifecycles(spark, awkward).select("service_id", *MEASURES)
    assert sort_rows(target.read().drop("last_batch")) == sort_rows(expected_df)


def test_archive_log_load_is_idempotent(spark, awkward, tmp_path):
    log_df = open_source(spark, awkward)["status_log"]
    archive = StoredTable(spark, str(tmp_path))
    assert [archive_log_load(archive, log_df, load_id) for load_id in (1, 1, 2)] == [
        True,
        False,
        True,
    ]
    assert sort_rows(archive.read()) == sort_rows(
        (*row, load_id) for row in collect_tuples(log_df) for load_id in (1, 2)
    )


@pytest.mark.parametrize("since", [None, date(2024, 6, 1)])
def test_late_arriving_starts_move_services_between_partitions(
    spark, make_source, tmp_path, since
):
    initial = [
        (1, "2023-01-10"),
        (2, "2023-02-10"),
        (3, "2023-03-10"),
        (4, "2023-05-10"),
    ]
    late = [(2, "2023-02-09"), (3, "2022-12-31"), (4, "2023-04-30"), (5, "2023-04-01")]

    def build_source(*starts: tuple[int, str]) -> str:
        log = []
        for key, day in starts:
            logged_at = "2024-06-01" if (key, day) in late else "2024-05-31 23:59:59"
            log += log_rows(key, f"1@{day} 10:00:00", logged_at)
        services = [(key, 1, 1) for key in range(1, 6)]
        return make_source(status_log=log, services=services, **MINIMAL_TABLES)

    warehouse = load_tables(spark, build_source(*initial), REQUIRED_DIMENSIONS)
    path = str(tmp_path / "daily")
    backfill_daily_fact(warehouse, build_source(*initial), path)
    january_mtimes = get_file_mtimes(f"{path}/month_start=2023-01-01")

    report = collect_tuples(
        backfill_daily_fact(warehouse, build_source(*initial, *late), path, since)
    )
    assert [(month.month, *rest) for month, *rest in report] == [
        (1, 1, 1, False),
        (2, 1, 1, True),
        (3, 1, 0, True),
        (4, 0, 2, True),
        (5, 1, 0, True),
    ]
    stored_df = spark.read.parquet(path).select("service_id", "date_key")
    assert sort_rows(stored_df) == [(1, 10), (2, 40), (4, 120), (5, 91)]
    assert (
        january_mtimes
        and get_file_mtimes(f"{path}/month_start=2023-01-01") == january_mtimes
    )

    # Only a full comparison (since=None) detects a change that has no late-arriving row.
    deletion_report_df = backfill_daily_fact(
        warehouse, build_source(*initial[1:], *late), path, since
    )
    assert [row.rewritten for row in deletion_report_df.collect()] == [
        since is None,
        False,
        False,
    ]


def test_customer_upsert_preserves_surrogate_keys_and_is_idempotent(spark, make_source):
    source = make_source(
        customers=[customer(10, "Same"), customer(20, "Old"), customer(30, "Named")],
        customer_edits=[
            edit(1, 1, 10, "Same"),
            edit(2, 5, 20, "Tied"),
            edit(3, 5, 20, "Winner"),
            edit(3, 5, 20, "Winner"),
            edit(4, 2, 20, "Back-dated"),
            edit(5, 1, 30, None),
            edit(6, 1, 25, "Later id"),
            edit(7, 1, 5, None),
        ],
    )
    warehouse = load_tables(spark, source, ["dim_customer"])
    for load_date in (EDITED, date(2025, 2, 3)):
        customers_df = upsert_customers(warehouse, source, load_date)
        actual_df = customers_df.select(
            "customer_key", "customer_id", "customer_name", "load_date"
        )
        assert sort_rows(actual_df) == [
            (1, 10, "Same", LOADED),
            (2, 20, "Winner", EDITED),
            (3, 30, None, EDITED),
            (4, 5, None, EDITED),
            (5, 25, "Later id", EDITED),
        ]


def test_only_tracked_column_changes_create_scd2_versions(spark, make_source):
    source = make_source(
        customers=[customer(1, "A")],
        customer_edits=[
            edit(1, 9, 1, "A"),
            edit(2, 2, 1, "A", address="moved"),
            edit(3, 4, 1, "overruled"),
            edit(4, 4, 1, None),
            edit(5, 3, 2, None),
        ],
    )
    history_df = dim_customer_history(spark, source).drop(
        "customer_type_id", "sector", "city_id"
    )
    assert sort_rows(history_df) == [
        (1, 1, "A", None, datetime(2024, 1, 4), False),
        (1, 2, None, datetime(2024, 1, 4), datetime(2024, 1, 9), False),
        (1, 3, "A", datetime(2024, 1, 9), None, True),
        (2, 1, None, datetime(2024, 1, 3), None, True),
    ]
