"""Test incremental loads against a full refresh, and diffs between warehouses."""

import shutil
from collections import ChainMap
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.datasets import MINIMAL_TABLES, log_rows
from tests.support import get_file_mtimes, sort_rows, collect_tuples
from waybill.cli import main
from waybill.plans.maintenance.customers import get_latest_edits
from waybill.plans.maintenance.editing import TableEditor
from waybill.plans.maintenance.increments import (
    LoadConflictError,
    get_applied_loads,
    apply_increment,
)
from waybill.plans.warehouse.comparison import compare_warehouses
from waybill.plans.warehouse.model import (
    DAILY,
    HOURLY,
    INCIDENTS,
    SNAPSHOT,
    TABLES,
    Link,
    LoadOptions,
)
from waybill.plans.warehouse.refresh import load_tables
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.sources.operational import open_source
from waybill.sources.tables import MissingTableError

THEN, NOW = date(2025, 1, 1), date(2025, 2, 1)


@pytest.mark.parametrize(
    "link, stop_at", [(Link.REFERENCE, "hourly_key"), (Link.SERVICE, "snapshot_key")]
)
def test_retried_load_is_idempotent_and_matches_full_refresh(
    spark, awkward, monkeypatch, link, stop_at
):
    tables = open_source(spark, awkward)
    filters = {
        "status_log": F.hash("logged_at") % 3 == 0,
        "incidents": col("incident_id") % 3 == 0,
    }
    old_tables = ChainMap(
        {name: tables[name].filter(~is_new) for name, is_new in filters.items()}, tables
    )
    # Simulate couriers and sites being added and deleted between the refresh and the load.
    for table, column in (("couriers", "courier_id"), ("sites", "site_id")):
        remapped_id = expr(f"if({column} = 2, 4, {column})")
        old_tables[table] = (
            tables[table].filter(f"{column} != 3").withColumn(column, remapped_id)
        )
    increment = ChainMap(
        {name: tables[name].filter(is_new) for name, is_new in filters.items()}, tables
    )
    tables_without_log = {name: tables[name] for name in tables if name != "status_log"}
    warehouse = load_tables(
        spark, old_tables, TABLES, options=LoadOptions(THEN, link), audited=False
    )
    original_commit = TableEditor.commit

    def failing_commit(editor, *args):
        if editor.key == stop_at:
            raise InterruptedError
        original_commit(editor, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableEditor, "commit", failing_commit)
        apply_increment(warehouse, tables_without_log, increment, NOW)
    assert get_applied_loads(warehouse) == []
    with pytest.raises(LoadConflictError, match=f"unfinished load {NOW}"):
        apply_increment(warehouse, tables_without_log, tables, NOW)
    assert apply_increment(warehouse, tables_without_log, increment, NOW)
    mtimes = get_file_mtimes(warehouse.folder)
    assert not apply_increment(warehouse, tables_without_log, increment, NOW)
    assert get_file_mtimes(warehouse.folder) == mtimes and get_applied_loads(
        warehouse
    ) == [str(NOW)]

    edits_df = get_latest_edits(tables["customer_edits"], "customer_id").drop(
        "edit_id", "effective_at"
    )
    customers_df = (
        tables["customers"].join(edits_df, "customer_id", "anti").unionByName(edits_df)
    )
    new_tables = ChainMap({"customers": customers_df}, tables)
    expected = load_tables(
        spark, new_tables, TABLES, options=LoadOptions(NOW, link), audited=False
    )
    assert collect_tuples(compare_warehouses(expected, warehouse)) == []


def test_load_preserves_surrogate_keys_and_diff_reports_changes(
    spark, make_source, tmp_path
):
    # Customer 2 has a site and services, but no customer record until the incremental load.
    base_tables = {**MINIMAL_TABLES, "sites": [(1, "", "", 1), (2, "", "", 1)]}
    services = [(10, 1, 1), (20, 2, 1), (30, 1, 1), (40, 1, 1)]
    incidents = [
        (2, None, None, None, "earlier"),
        (1, datetime(2024, 3, 5), None, None, "later"),
    ]
    log = [row for key in (10, 20, 30, 40) for row in log_rows(key, "1@08:00:00")]
    old_source = make_source(
        status_log=log, services=services, incidents=incidents[:1], **base_tables
    )
    new_source = make_source(
        services=[(5, 2, 1), *services], incidents=incidents, **base_tables
    )
    late_events = {
        5: "1@07:00:00",
        10: "1@09:00:00",
        30: "3@bad",
        40: "1@2022-12-31 08:00:00",
    }
    increment = make_source(
        status_log=[
            row for key, events in late_events.items() for row in log_rows(key, events)
        ],
        incidents=incidents[1:],
        customer_edits=[(1, datetime(2025, 1, 5), 2)],
    )
    baseline = load_tables(
        spark,
        old_source,
        TABLES,
        str(tmp_path / "old"),
        LoadOptions(THEN),
        audited=False,
    )
    warehouse_dir = shutil.copytree(baseline.folder, str(tmp_path / "new"))
    main(
        f"load-increment --source {new_source} --increment {increment} --warehouse {warehouse_dir} "
        f"--load-date {NOW} --name first".split()
    )

    def read_rows(name: str, *columns: str) -> list[tuple]:
        df = StoredWarehouse(spark, warehouse_dir)[name]
        return sort_rows(df.select(TABLES[name].primary_key, *columns, "load_date"))

    assert read_rows(SNAPSHOT, "service_id", "customer_key", "incident_count") == [
        (1, 10, 1, 0, THEN),
        (2, 20, 2, 0, NOW),
        (3, 30, 1, 1, NOW),
        (4, 40, 1, 0, NOW),
        (5, 5, 2, 0, NOW),
    ]
    assert (
        read_rows(HOURLY, "service_id")
        == read_rows(DAILY, "service_id")
        == [
            (1, 10, THEN),
            (2, 30, THEN),
            (4, 5, NOW),
            (5, 20, NOW),
        ]
    )
    assert read_rows(INCIDENTS, "incident_key", "customer_key") == [
        (1, 1, 2, NOW),
        (2, 2, 1, NOW),
        (3, 2, 1, NOW),
        (4, 2, 1, NOW),
        (5, 1, 2, NOW),
    ]

    main(
        f"diff --old {baseline.folder} --warehouse {warehouse_dir} --output {tmp_path}/diff".split()
    )
    diff_df = spark.read.parquet(f"{tmp_path}/diff").filter(col("table_name") != HOURLY)
    assert sort_rows(diff_df) == [
        ("dim_customer", "2", "added", 0, 1, []),
        ("dim_incident", "1", "added", 0, 1, []),
        (DAILY, "20", "added", 0, 1, []),
        (DAILY, "40", "removed", 1, 0, []),
        (DAILY, "5", "added", 0, 1, []),
        (INCIDENTS, "1", "added", 0, 3, []),
        (INCIDENTS, "2", "changed", 1, 2, ["customer_key"]),
        (SNAPSHOT, "20", "changed", 1, 1, ["customer_key"]),
        (SNAPSHOT, "30", "changed", 1, 1, ["incident_count"]),
        (SNAPSHOT, "40", "changed", 1, 1, ["date_key", "started_at"]),
        (SNAPSHOT, "5", "added", 0, 1, []),
    ]


def test_deduplicates_loads_by_content(spark, make_source):
    source = make_source(services=[(10, 1, 1), (20, 1, 1)], **MINIMAL_TABLES)
    first, second = (
        make_source(status_log=log_rows(key, "1@08:00:00, 3@bad")) for key in (10, 20)
    )
    warehouse = load_tables(spark, source, TABLES, options=LoadOptions(THEN))
    assert apply_increment(warehouse, source, first, NOW)
    with pytest.raises(LoadConflictError, match="had other rows"):
        apply_increment(warehouse, source, second, NOW, name=str(NOW))
    assert apply_increment(warehouse, source, second, NOW)
    assert not apply_increment(
        warehouse, source, first, date(2025, 2, 2), name="sent again"
    )

    # A partial refresh rebuilds the snapshot with the loaded rows but without the load metadata.
    full_source = make_source(
        status_log=[
            row for key in (10, 20) for row in log_rows(key, "1@08:00:00, 3@bad")
        ],
        services=[(10, 1, 1), (20, 1, 1)],
        **MINIMAL_TABLES,
    )
    warehouse = load_tables(spark, full_source, [SNAPSHOT], warehouse.folder)
    assert not apply_increment(warehouse, source, second, NOW)

    assert get_applied_loads(warehouse) == [str(NOW), f"{NOW}.2"]
    snapshot_df = warehouse[SNAPSHOT].select("service_id", "incident_count")
    assert sort_rows(snapshot_df) == [(10, 1), (20, 1)]
    assert sort_rows(warehouse[DAILY].select("daily_key", "service_id")) == [
        (1, 10),
        (2, 20),
    ]


def test_comparison_requires_all_tables(spark, make_source):
    partial_warehouse = load_tables(spark, make_source(), ["dim_date"])
    with pytest.raises(MissingTableError, match="lacks dim_hour"):
        compare_warehouses(partial_warehouse, partial_warehouse)
