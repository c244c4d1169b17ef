"""Helpers for building DataFrames and for comparing results."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.datasets import make_arrow_table
from waybill.runtime import session_settings
from waybill.sources.operational import SCHEMAS


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls last, for order-independent comparison."""
    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the operational tables in ``source_dir``."""
    with duckdb.connect(config={"threads": "1"}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(source_dir: str, query: str) -> list[tuple]:
    return _sorted_arrow_rows(run_sql(source_dir, query))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert _sorted_arrow_rows(actual) == [
        tuple(map(_approx_if_float, row)) for row in _sorted_arrow_rows(expected)
    ]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def _sorted_arrow_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(row.values() for row in table.to_pylist())


def get_file_mtimes(root_dir: str | Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``root_dir``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def disable_broadcast_joins(spark: SparkSession):
    """Disable automatic broadcast joins to mimic large tables, and AQE to keep shuffle partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    return session_settings(spark, settings)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with ``metric`` for each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setJobGroup(job_group, f"counting {metric}")
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            counts.append(getattr(store.lastStageAttempt(stage_id), metric)())
        except Py4JJavaError:
            # In long-running sessions, Spark quickly evicts skipped stages from the status store.
            assert tracker.getStageInfo(stage_id) is None


def rows_scanned(spark: SparkSession):
    return stage_metric(spark, "inputRecords")


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def run_selected_jobs(
    request, spark: SparkSession
) -> Iterator[dict[tuple[Callable, str], Future]]:
    """Run ``job`` on ``dataset`` concurrently for the module's selected tests and yield the futures.

    Query planning dominates runtime on small tables, so this runs the module several times faster.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["job"], case["dataset"]): pool.submit(
                lambda job, source_dir: job(spark, source_dir).toArrow(),
                case["job"],
                request.getfixturevalue(case["dataset"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)
