"""Test syncing the courier, site and date dimensions between full warehouse refreshes."""

from collections import ChainMap
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from tests.datasets import MINIMAL_TABLES, log_rows
from tests.support import (
    get_file_mtimes,
    sort_rows,
    stage_metric,
    collect_tuples,
    disable_broadcast_joins,
)
from waybill.cli import main
from waybill.plans.maintenance.dimensions import (
    DimensionSync,
    sync_dimensions,
    widen_calendar,
)
from waybill.plans.maintenance.editing import TableEditor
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

THEN, NOW = date(2025, 1, 1), date(2025, 2, 1)
EXTENDED_DATE_RANGE = {"first_day": date(2022, 12, 1), "last_day": date(2025, 1, 3)}


def test_retried_loads_are_idempotent_and_match_full_refresh(
    spark, awkward, monkeypatch
):
    tables = open_source(spark, awkward)
    # Simulate stale dimensions: ID 3 is missing, and the since-deleted ID 4 replaces ID 2.
    stale_tables = {}
    for table, key in (("couriers", "courier_id"), ("sites", "site_id")):
        remapped_id = expr(f"if({key} = 2, 4, {key})")
        stale_tables[table] = (
            tables[table].filter(f"{key} != 3").withColumn(key, remapped_id)
        )
    tables_without_log = {name: tables[name] for name in tables if name != "status_log"}
    options = LoadOptions(THEN, Link.SERVICE)
    warehouse = load_tables(
        spark, ChainMap(stale_tables, tables), TABLES, options=options
    )
    original_commit = TableEditor.commit

    def failing_commit(editor, *args):
        if editor.name == DAILY:
            raise InterruptedError
        return original_commit(editor, *args)

    for load, bounds in ((sync_dimensions, {}), (widen_calendar, EXTENDED_DATE_RANGE)):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(TableEditor, "commit", failing_commit)
            load(warehouse, tables_without_log, NOW, **bounds)
        warehouse = StoredWarehouse(spark, warehouse.folder)
        for key, parent in TABLES[DAILY].parents.items():
            assert warehouse[DAILY].join(warehouse[parent], key, "anti").isEmpty()
        assert load(warehouse, tables_without_log, NOW, **bounds)
        mtimes = get_file_mtimes(warehouse.folder)
        assert not load(warehouse, tables_without_log, NOW, **bounds)
        assert get_file_mtimes(warehouse.folder) == mtimes

    expected = load_tables(
        spark, tables, TABLES, options=replace(options, **EXTENDED_DATE_RANGE)
    )
    assert collect_tuples(compare_warehouses(expected, warehouse)) == []


def test_preserves_surrogate_keys_and_updates_load_date_only_on_change(
    spark, make_source, tmp_path
):
    start_times = {
        10: "2022-12-31 08:00:00",
        20: "08:00:00",
        30: "08:00:00",
        40: "08:00:00",
    }
    tables = {
        **MINIMAL_TABLES,
        "customers": [(0,), (1,)],
        "services": [(10, 1, 1), (20, 0, 1), (30, 1, 0), (40, 1, 1)],
        "status_log": [
            row for key, ts in start_times.items() for row in log_rows(key, f"1@{ts}")
        ],
        "incidents": [(0, datetime(2022, 12, 30))],
    }
    updates = {
        "couriers": [(0,), (1, None, NOW)],
        "sites": [(0, "", "", 1), *tables["sites"]],
    }
    new_source = make_source(**tables | updates)
    warehouse_dir = str(tmp_path)
    load_tables(spark, make_source(**tables), TABLES, warehouse_dir, LoadOptions(THEN))
    for command in ("sync-dimensions", "widen-calendar --first-day 2022-12-30"):
        main(
            f"{command} --source {new_source} --warehouse {warehouse_dir} --load-date {NOW}".split()
        )
    warehouse = StoredWarehouse(spark, warehouse_dir)

    def read_rows(name: str, *columns: str) -> list[tuple]:
        return sort_rows(
            warehouse[name].select(TABLES[name].primary_key, *columns, "load_date")
        )

    assert read_rows("dim_courier", "courier_id", "left_on") == [
        (1, 1, NOW, NOW),
        (2, 0, None, NOW),
    ]
    assert read_rows("dim_site", "site_id") == [(1, 1, THEN), (2, 0, NOW)]
    assert read_rows("dim_date", "date")[-3:] == [
        (731, date(2024, 12, 31), THEN),
        (732, date(2022, 12, 30), NOW),
        (733, date(2022, 12, 31), NOW),
    ]
    assert read_rows(SNAPSHOT, "service_id", "date_key", "courier_key") == [
        (1, 10, 733, 1, NOW),
        (2, 20, 429, 1, THEN),
        (3, 30, 429, 2, NOW),
        (4, 40, 429, 1, THEN),
    ]
    assert (
        read_rows(HOURLY, "service_id")
        == read_rows(DAILY, "service_id")
        == [
            (1, 40, THEN),
            (2, 20, NOW),
            (3, 30, NOW),
            (4, 10, NOW),
        ]
    )
    assert read_rows(INCIDENTS, "date_key") == [(1, 732, NOW)]

    assert warehouse.next_options().first_day == date(2022, 12, 30)
    with pytest.raises(ValueError, match="only a refresh can narrow it"):
        widen_calendar(warehouse, new_source, NOW, first_day=date(2023, 1, 1))


def test_unchanged_rows_are_shuffled_at_most_once(spark, make_source):
    num_services = 5000
    source = make_source(
        services=[(key, 1, 1 if key else None) for key in range(num_services + 1)],
        status_log=[
            row
            for key in range(num_services + 1)
            for row in log_rows(key, "1@08:00:00")
        ],
        **MINIMAL_TABLES,
    )
    warehouse = load_tables(spark, source, [DAILY])
    sync = DimensionSync(warehouse, open_source(spark, source), {}, NOW)
    # The snapshot step shuffles only source service headers; the demand step shuffles two fact tables.
    for name, step, expected_shuffles in (
        (SNAPSHOT, sync.snapshot, 1),
        (DAILY, sync.demand, 2),
    ):
        with disable_broadcast_joins(spark), stage_metric(
            spark, "shuffleWriteRecords"
        ) as shuffle_counts:
            assert collect_tuples(step(TableEditor(warehouse, name))) == []
        assert sum(shuffle_counts) // num_services == expected_shuffles
