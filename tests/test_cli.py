"""End-to-end CLI tests, from argument parsing to persisted output."""

from datetime import date

import pytest

from tests.support import fetch_sql_rows, collect_tuples
from waybill.cli import main
from waybill.plans.warehouse.model import Link
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.sources.operational import open_source
from waybill.sources.tables import MissingTableError, StoredTable


def waybill(command: str, *extra_args: str) -> None:
    main([*command.split(), *extra_args])


def test_loads_queries_and_maintains_warehouse(spark, awkward, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    waybill(
        f"refresh --source {awkward} --target {warehouse_dir} --load-date 2025-03-01 --link service "
        "--first-day 2024-01-01 --last-day 2024-12-31"
    )
    waybill(f"resume --target {warehouse_dir}")
    assert "written_by_run" in capsys.readouterr().out
    assert StoredWarehouse(spark, str(warehouse_dir)).options.link is Link.SERVICE

    query = "SELECT count(*) AS days, max(load_date) AS loaded FROM dim_date"
    waybill(f"sql --warehouse {warehouse_dir} --output {tmp_path}/answer", query)
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        (366, date(2025, 3, 1))
    ]

    waybill(f"reports --warehouse {warehouse_dir} --output {tmp_path}/reports")
    assert len(list(tmp_path.glob("reports/*/_SUCCESS"))) == 12

    def count_rows(table_name: str) -> int:
        return StoredWarehouse(spark, str(warehouse_dir))[table_name].count()

    waybill(
        f"backfill --source {awkward} --warehouse {warehouse_dir} --target {tmp_path}/monthly"
    )
    assert spark.read.parquet(f"{tmp_path}/monthly").count() == count_rows(
        "fact_service_daily"
    )

    waybill(f"upsert-customers --source {awkward} --warehouse {warehouse_dir}")
    ids_query = (
        "SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_edits"
    )
    assert count_rows("dim_customer") == len(fetch_sql_rows(awkward, ids_query))


def test_batch_and_streaming_service_counts_match(spark, awkward, tmp_path, capsys):
    log_dir, batch_dir, stream_dir = (
        str(tmp_path / name) for name in ("log", "merged", "streamed")
    )
    open_source(spark, awkward)["status_log"].write.parquet(log_dir)
    for _ in range(2):
        waybill(
            f"merge-batch --source {awkward} --log {log_dir} --batch 1 --target {batch_dir}"
        )
    assert "already merged" in capsys.readouterr().out

    waybill(
        f"stream service-snapshot --source {awkward} --inbox {log_dir} --target {stream_dir} "
        "--state-partitions 1"
    )
    counts = [
        StoredTable(spark, path).read().count()
        for path in (batch_dir, f"{stream_dir}/table")
    ]
    assert counts[0] == counts[1] > 0


def test_runs_job_by_name_with_parameters(spark, sample, tmp_path):
    waybill(f"run slowest_services --source {sample} --set k=3 --output {tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    with pytest.raises(SystemExit, match="takes k, not n"):
        waybill(f"run slowest_services --source {sample} --set n=3")


def test_reports_require_warehouse_tables(spark, tmp_path):
    with pytest.raises(MissingTableError, match="lacks dim_date"):
        waybill(f"reports --warehouse {tmp_path} --output {tmp_path}/reports")
