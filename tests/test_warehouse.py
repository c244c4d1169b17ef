"""Tests for loading, resuming and reading the stored warehouse."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.datasets import MINIMAL_TABLES, log_rows
from tests.support import (
    assert_same_table,
    get_file_mtimes,
    sort_rows,
    get_physical_plan,
    rows_scanned,
    fetch_sql_rows,
    stage_metric,
    collect_tuples,
    disable_broadcast_joins,
)
from waybill.cli import main
from waybill.functions.labels import MONTH_NAMES, WEEKDAY_NAMES
from waybill.operators import constraints
from waybill.operators.numbering import number_rows
from waybill.plans.maintenance.customers import upsert_customers
from waybill.plans.quality.audits import constraint_violations
from waybill.plans.quality.profiles import profile_columns
from waybill.plans.reports.demand import top_site_per_customer_by_service
from waybill.plans.reports.incidents import (
    incident_frequency,
    incident_frequency_by_service,
)
from waybill.plans.reports.pack import publish_reports
from waybill.plans.warehouse import build, refresh, single_tables
from waybill.plans.warehouse.model import (
    BY_SERVICE_OPTIONS,
    DAILY,
    DEFAULT_OPTIONS,
    HOURLY,
    INCIDENTS,
    SNAPSHOT,
    TABLES,
)
from waybill.plans.warehouse.refresh import ConstraintError, load_tables, resume_refresh
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.runtime import get_shared_dir
from waybill.sources.files import Folder
from waybill.sources.operational import OPTIONAL_COLUMNS, MissingColumnsError
from waybill.sources.tables import MissingTableError

NEXT_DAY_OPTIONS = replace(DEFAULT_OPTIONS, load_date=date(2025, 2, 2))

# Expected ascending sort key for each report.
REPORT_SORT_KEYS = {
    "demand_by_month": lambda row: (row.year, MONTH_NAMES.index(row.month_name)),
    "demand_by_weekday": lambda row: WEEKDAY_NAMES.index(row.weekday_name),
    "demand_by_hour": lambda row: -row.services,
    "customer_monthly_demand": lambda row: (
        row[0],
        row.year,
        MONTH_NAMES.index(row.month_name),
    ),
    "courier_scorecard": lambda row: -row.services,
    "top_site_per_customer": lambda row: -row.site_services,
    "end_to_end_time": lambda row: 0,
    "phase_bottlenecks": lambda row: -row.avg_minutes,
    "incident_frequency": lambda row: -row.occurrences,
    "incident_impact": lambda row: row.service_type,
    "customer_site_demand": lambda row: -row.services,
    "weekday_load_check": lambda row: row.weekday,
}


@pytest.fixture(scope="module")
def warehouse(spark, awkward, tmp_path_factory):
    return load_tables(
        spark, awkward, TABLES, str(tmp_path_factory.mktemp("warehouse"))
    )


@pytest.fixture
def target(warehouse, tmp_path):
    """Return the path to a copy of the loaded warehouse that a test can modify."""
    return shutil.copytree(warehouse.folder, str(tmp_path / "warehouse"))


def inject_write_failure(monkeypatch, failing_table: str) -> None:
    """Fail a load after a table's files are written but before the table is committed."""

    def failing_audit(df, name, tables, metrics):
        if name == failing_table:
            raise InterruptedError

    monkeypatch.setattr(refresh, "audit_table", failing_audit)


def rewritten(mtimes_before: dict, folder: str) -> set[str]:
    changed = get_file_mtimes(folder).items() - mtimes_before.items()
    return {path.relative_to(folder).parts[0] for path, _ in changed} & set(TABLES)


def test_tables_match_declared_schemas(warehouse):
    for name, definition in TABLES.items():
        assert warehouse[name].dtypes == [
            (f.name, f.data_type) for f in definition.fields
        ]


def test_generates_date_and_hour_dimensions(warehouse):
    days = sort_rows(warehouse["dim_date"])
    hours = sort_rows(warehouse["dim_hour"])
    assert [day[0] for day in days] == list(range(1, 732))
    assert days[0][1:6] == (date(2023, 1, 1), 2023, 1, 1, 6)
    assert days[-1][1:6] == (date(2024, 12, 31), 2024, 12, 31, 1)
    assert (len(hours), hours[0][:3], hours[-1][:3]) == (
        24,
        (1, 0, "Madrugada"),
        (24, 23, "Noche"),
    )


def test_report_rejects_mismatched_link_strategy(spark, warehouse):
    with pytest.raises(ValueError, match="service link"):
        top_site_per_customer_by_service(spark, warehouse.folder)


def test_valid_build_violates_only_max_length_constraints(spark, warehouse):
    results = collect_tuples(constraint_violations(spark, warehouse.folder))
    assert len(results) == len({row[:3] for row in results}) == 67
    violations = {}
    for name, definition in TABLES.items():
        rows = warehouse[name].collect()
        for field in (field for field in definition.fields if field.max_length):
            lengths = [len(row[field.name] or "") for row in rows]
            violations[name, field.name, "max_length"] = sum(
                n > field.max_length for n in lengths
            )
    assert any(violations.values())
    assert all(row[3] == violations.get(row[:3], 0) for row in results)


@pytest.mark.parametrize(
    "doomed, left",
    [
        ("dim_site", {"dim_site", SNAPSHOT, HOURLY, DAILY, INCIDENTS}),
        (HOURLY, {HOURLY}),
    ],
)
def test_resumed_refresh_matches_uninterrupted_refresh(
    spark, warehouse, awkward, tmp_path, monkeypatch, doomed, left
):
    target = str(tmp_path)
    inject_write_failure(monkeypatch, doomed)
    with pytest.raises(InterruptedError):
        refresh.refresh_warehouse(spark, awkward, target)
    monkeypatch.undo()
    with pytest.raises(MissingTableError, match=doomed):
        publish_reports(spark, target)

    mtimes_before = get_file_mtimes(target)
    summary = resume_refresh(spark, target).collect()
    assert {row.table_name for row in summary if row.written_by_run == 2} == left
    assert rewritten(mtimes_before, target) == left
    for name, df in StoredWarehouse(spark, target).items():
        assert_same_table(df, warehouse[name].toArrow())

    mtimes_after = get_file_mtimes(target)
    resume_refresh(spark, target)
    assert get_file_mtimes(target) == mtimes_after


def test_readers_see_previous_version_after_failed_refreshes(
    spark, warehouse, target, sample, monkeypatch
):
    inject_write_failure(monkeypatch, INCIDENTS)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            load_tables(spark, sample, ["dim_incident"], target, NEXT_DAY_OPTIONS)
    visible_df = StoredWarehouse(spark, target)["dim_incident"]
    assert_same_table(visible_df, warehouse["dim_incident"].toArrow())

    monkeypatch.undo()
    resume_refresh(spark, target)
    new_ids_df = StoredWarehouse(spark, target)["dim_incident"].select(
        "incident_id", "load_date"
    )
    expected = fetch_sql_rows(
        sample, "SELECT incident_id, DATE '2025-02-02' FROM incidents"
    )
    assert sort_rows(new_ids_df) == expected


def test_customer_upsert_fails_while_refresh_is_incomplete(
    spark, target, awkward, monkeypatch
):
    inject_write_failure(monkeypatch, "dim_status")
    with pytest.raises(InterruptedError):
        load_tables(spark, awkward, ["dim_customer", "dim_status"], target)
    with pytest.raises(RuntimeError, match="Finish the refresh"):
        upsert_customers(
            StoredWarehouse(spark, target), awkward, NEXT_DAY_OPTIONS.load_date
        )


def test_partial_load_rewrites_only_table_and_dependents(spark, target, awkward):
    mtimes_before = get_file_mtimes(target)
    load_tables(spark, awkward, ["dim_site"], target, NEXT_DAY_OPTIONS).require(TABLES)
    assert rewritten(mtimes_before, target) == {"dim_site", HOURLY, DAILY}


def test_changing_link_strategy_reloads_all_stored_tables(spark, awkward, tmp_path):
    load_tables(spark, awkward, ["dim_hour", "dim_date"], str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    load_tables(spark, awkward, ["dim_hour"], str(tmp_path), BY_SERVICE_OPTIONS)
    assert rewritten(mtimes_before, str(tmp_path)) == {"dim_hour", "dim_date"}


def test_partial_load_preserves_link_strategy_and_calendar_range(
    spark, awkward, tmp_path
):
    target = str(tmp_path)
    options = replace(BY_SERVICE_OPTIONS, first_day=date(2022, 1, 1))
    load_tables(spark, awkward, [INCIDENTS], target, options)
    mtimes_before = get_file_mtimes(target)
    single_tables.dim_status(spark, awkward, target)
    main(f"refresh --source {awkward} --target {target} --tables dim_status".split())
    assert rewritten(mtimes_before, target) == {"dim_status"}
    assert StoredWarehouse(spark, target).next_options() == options


def test_refresh_writes_each_table_once_and_assigns_demand_keys_once(
    spark, awkward, tmp_path, monkeypatch
):
    key_columns = []

    def number_rows_spy(df, order, name, **hints):
        key_columns.append(name)
        return number_rows(df, order, name, **hints)

    monkeypatch.setattr(build, "number_rows", number_rows_spy)
    scratch_dir = Folder(spark, get_shared_dir(spark))
    size_before = scratch_dir.size()
    load_tables(spark, awkward, [HOURLY, DAILY], str(tmp_path))
    assert "hourly_key" in key_columns and len(key_columns) == len(
        set(key_columns) - {"daily_key"}
    )
    assert scratch_dir.size() == size_before


def test_only_service_link_requires_optional_source_columns(
    spark, warehouse, awkward, tmp_path
):
    source = shutil.copytree(awkward, str(tmp_path / "source"))
    target = str(tmp_path / "warehouse")
    for table, column in (name.split(".") for name in OPTIONAL_COLUMNS):
        path = Path(source, f"{table}.parquet")
        pq.write_table(pq.read_table(path).drop_columns(column), path)
    for name, df in load_tables(spark, source, TABLES, target).items():
        assert_same_table(df, warehouse[name].toArrow())
    assert collect_tuples(incident_frequency(spark, source)) == collect_tuples(
        incident_frequency(spark, awkward)
    )

    mtimes_before = get_file_mtimes(target)
    with pytest.raises(
        MissingColumnsError, match="lacks incidents.service_id, services.site_id"
    ):
        load_tables(spark, source, TABLES, target, BY_SERVICE_OPTIONS)
    assert get_file_mtimes(target) == mtimes_before
    with pytest.raises(MissingColumnsError, match="lacks incidents.service_id"):
        incident_frequency_by_service(spark, source)
    with pytest.raises(MissingColumnsError, match="lacks services.site_id"):
        top_site_per_customer_by_service(spark, source)


def test_not_null_violation_aborts_load_before_writing_facts(
    spark, make_source, tmp_path
):
    source = make_source(incidents=[(None,), (1,)])
    with pytest.raises(ConstraintError, match="1 rows break not_null on incident_id"):
        load_tables(spark, source, [INCIDENTS], str(tmp_path))
    assert not StoredWarehouse(spark, str(tmp_path)).table("dim_incident").exists()
    assert not (tmp_path / INCIDENTS).exists()


def test_max_length_violation_is_logged_without_truncation(spark, make_source, caplog):
    df = single_tables.dim_status(spark, make_source(statuses=[(1, "x" * 101)]))
    assert df.first().status_name == "x" * 101
    assert "dim_status.status_name has 1 overlong" in caplog.text


def test_missing_source_column_fails_before_any_write(spark, make_source, tmp_path):
    path = Path(make_source(), "statuses.parquet")
    pq.write_table(pq.read_table(path).drop_columns("status_name"), path)
    with pytest.raises(ValueError, match="lacks statuses.status_name"):
        refresh.refresh_warehouse(spark, str(path.parent), str(tmp_path))
    assert not get_file_mtimes(tmp_path)


@pytest.mark.parametrize(
    "options", [DEFAULT_OPTIONS, BY_SERVICE_OPTIONS], ids=lambda o: o.link.value
)
def test_surrogate_keys_are_independent_of_partition_count(spark, awkward, options):
    single_partition = load_tables(spark, awkward, TABLES, options=options)
    with disable_broadcast_joins(spark):
        multi_partition = load_tables(spark, awkward, TABLES, options=options)
    assert (
        len(single_partition[SNAPSHOT].inputFiles())
        == 1
        < len(multi_partition[SNAPSHOT].inputFiles())
    )
    for name in TABLES:
        assert_same_table(multi_partition[name], single_partition[name].toArrow())


def test_load_audits_and_counts_table_in_single_scan(spark, make_source):
    source = make_source(statuses=[(code, "x" * 101) for code in range(5000)])
    with rows_scanned(spark) as scan_counts:
        summary = collect_tuples(
            refresh.refresh_warehouse(spark, source, names=["dim_status"])
        )
    assert summary == [("dim_status", 5000, 0, DEFAULT_OPTIONS.load_date)]
    assert sum(scan_counts) // 5000 == 1


def test_full_refresh_validates_keys_without_separate_query(
    spark, awkward, monkeypatch
):
    monkeypatch.delattr(constraints, "count_violations")
    assert set(load_tables(spark, awkward, TABLES).last_keys(TABLES)) == set(TABLES)


def test_upserted_dimension_is_recounted_and_used_to_validate_facts(
    spark, target, awkward
):
    stored_warehouse = StoredWarehouse(spark, target)
    old_count = stored_warehouse["dim_customer"].count()
    new_count = upsert_customers(
        stored_warehouse, awkward, NEXT_DAY_OPTIONS.load_date
    ).count()
    assert "dim_customer" not in stored_warehouse.last_keys(TABLES)
    summary = refresh.refresh_warehouse(
        spark, awkward, target, names=[INCIDENTS]
    ).collect()
    assert (
        {row.table_name: row.row_count for row in summary}["dim_customer"]
        == new_count
        > old_count
    )


def test_fact_rows_for_single_incident_are_not_shuffled(spark, make_source):
    services = [(key, 1) for key in range(5000)]
    source = make_source(services=services, incidents=[(1,)], **MINIMAL_TABLES)
    with disable_broadcast_joins(spark), stage_metric(
        spark, "shuffleWriteRecords"
    ) as shuffled:
        loaded = load_tables(spark, source, [INCIDENTS])
    assert loaded[INCIDENTS].count() == 5000 and 0 < sum(shuffled) < 5000


def test_daily_fact_reuses_hourly_fact_without_shuffle(spark, warehouse):
    daily_df = build.TableBuilder(spark, {}, warehouse, warehouse.options).build(
        DAILY, {HOURLY}
    )
    assert "Exchange" not in get_physical_plan(daily_df)
    assert_same_table(daily_df, warehouse[DAILY].toArrow())
