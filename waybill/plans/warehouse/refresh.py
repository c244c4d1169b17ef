"""Warehouse load orchestration: full, partial and resumed refreshes.

Each table follows write-audit-publish: it is staged, audited during the write, and only then
committed. Readers switch to the new tables once the last one is committed. Every run is recorded
in the target before it writes any data.
"""

import logging
import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.constraints import MAX_LENGTH, WriteMetrics
from waybill.operators.shaping import union_labeled
from waybill.plans.warehouse.build import (
    LOAD_STAGES,
    SOURCE_TABLES,
    TableBuilder,
    get_required_source_columns,
    resolve_dependencies,
)
from waybill.plans.warehouse.model import DAILY, TABLES, Link, LoadOptions
from waybill.plans.warehouse.store import (
    WRITE_METRICS_KEY,
    LiveWarehouse,
    Run,
    StoredWarehouse,
    open_warehouse,
)
from waybill.runtime import run_concurrently, new_work_dir
from waybill.sources.operational import Source, Tables, open_source, require_columns
from waybill.sources.tables import MissingTableError, CommitMetadata

logger = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """A table violates a key or not-null constraint and was not published."""


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    options: LoadOptions | None = None,
    names: Iterable[str] = TABLES,
) -> DataFrame:
    """Rebuild tables (all eleven by default) and return their row and unresolved-key counts."""
    warehouse = load_tables(spark, source, names, target, options)
    return describe_tables(warehouse).drop("written_by_run")


def resume_refresh(
    spark: SparkSession, target: str, source: Source | None = None
) -> DataFrame:
    """Resume the latest refresh of ``target`` using its recorded source and options.

    Committed tables are skipped. Returns each table's row count and the run that wrote it.
    """
    warehouse = StoredWarehouse(spark, target)
    last_run = Run.latest_in(warehouse.started)
    if last_run is None:
        raise MissingTableError(f"No refresh was ever started in {target}")
    if last_run != warehouse.run:
        if source is None and last_run.source is None:
            raise ValueError(
                "This refresh was started from DataFrames; pass them again"
            )
        _execute_refresh(
            warehouse,
            source or last_run.source,
            replace(last_run, number=last_run.number + 1),
        )
    return describe_tables(warehouse).select(
        "table_name", "row_count", "written_by_run"
    )


def start_refresh(
    warehouse: StoredWarehouse,
    source: Source,
    names: Iterable[str],
    options: LoadOptions | None = None,
    audited: bool = True,
) -> None:
    """Load the given tables, their missing upstream tables and their stored downstream tables.

    Without ``options``, the warehouse keeps its link strategy and calendar. Changing either
    triggers a full reload.
    """
    options = options or warehouse.next_options()
    refresh_id = uuid.uuid4().hex
    previous_run = warehouse.run
    stored = previous_run.tables if previous_run else {}
    stale = set(names)
    if (
        previous_run
        and replace(previous_run.options, load_date=options.load_date) != options
    ):
        stale.update(stored)
    reused = {
        name: stored[name]
        for name in stored
        if not resolve_dependencies([name]) & stale
    }
    required = resolve_dependencies(stale.union(stored))

    tables = {name: reused.get(name, refresh_id) for name in TABLES if name in required}
    location = source if isinstance(source, str) else None
    _execute_refresh(
        warehouse, source, Run(refresh_id, 1, tables, location, options, audited)
    )


def load_tables(
    spark: SparkSession,
    source: Source,
    names: Iterable[str],
    target: str | None = None,
    options: LoadOptions | None = None,
    audited: bool = True,
) -> StoredWarehouse:
    """Run :func:`start_refresh` in ``target`` or a new work directory and return the warehouse."""
    warehouse = StoredWarehouse(spark, target or new_work_dir(spark, "warehouse"))
    start_refresh(warehouse, source, names, options, audited)
    return warehouse


def load_table(
    spark: SparkSession,
    source: Source,
    name: str,
    target: str | None = None,
    link: Link | None = None,
) -> DataFrame:
    """Load one table and return the stored result.

    The calendar is preserved, as is the link strategy unless ``link`` is given.
    """
    warehouse = StoredWarehouse(spark, target or new_work_dir(spark, "warehouse"))
    start_refresh(warehouse, source, [name], warehouse.next_options(link=link))
    return warehouse[name]


def open_or_load_warehouse(
    spark: SparkSession, location: Source, names: Iterable[str], audited: bool = True
) -> StoredWarehouse:
    """Open the warehouse at ``location``, or load a new one if it is an operational source.

    Raises if any table in ``names`` is missing from the result.
    """
    warehouse = open_warehouse(spark, location)
    if isinstance(warehouse, LiveWarehouse):
        return load_tables(
            spark, warehouse.source, names, None, warehouse.options, audited
        )
    warehouse.require(names)
    return warehouse


def describe_tables(warehouse: StoredWarehouse) -> DataFrame:
    """Return each table's row count, null-key row count, load date and the run that wrote it.

    Counts come from the write metrics. A table is scanned only if it was modified after the load.
    """

    def describe_table(name: str) -> DataFrame:
        metadata = warehouse.notes(name)
        count_exprs = TABLES[name].row_counts
        df = (
            warehouse.spark.range(0, 1, numPartitions=1)
            if WRITE_METRICS_KEY in metadata
            else warehouse[name]
        )
        return df.selectExpr(
            *(
                f"bigint({metadata.get(WRITE_METRICS_KEY, count_exprs)[metric]}) AS {metric}"
                for metric in count_exprs
            ),
            f"DATE '{metadata['load_date']}' AS load_date",
            f"{metadata['run']} AS written_by_run",
        )

    return union_labeled(
        {name: describe_table(name) for name in warehouse.run.tables}, "table_name"
    )


def audit_table(
    df: DataFrame, name: str, warehouse: Tables, metrics: WriteMetrics
) -> None:
    """Raise on key and not-null violations. Max-length violations are only logged."""
    errors = []
    for column, rule, violation_count in metrics.violations(df, warehouse):
        if rule == MAX_LENGTH:
            logger.warning(
                "%s.%s has %d overlong values, stored whole",
                name,
                column,
                violation_count,
            )
        else:
            errors.append(f"{violation_count} rows break {rule} on {column}")
    if errors:
        raise ConstraintError(f"{name} was not published: {'; '.join(errors)}")


def _execute_refresh(warehouse: StoredWarehouse, source: Source, run: Run) -> None:
    """Load a run's pending tables stage by stage, then record the run as completed."""
    spark = warehouse.spark
    active_versions = {name: warehouse.stamp(name) for name in run.tables}
    warehouse.follow(run)
    pending = warehouse.unfinished(run.tables)

    # Open the source first so that a bad path or schema fails before anything is written.
    source_tables = open_source(spark, source)
    link = run.options.link
    require_columns(
        source_tables,
        (
            column
            for name in pending
            for column in get_required_source_columns(name, link)
        ),
    )
    input_names = sorted(
        {table for name in pending for table in SOURCE_TABLES.get(name, ())}
    )
    input_tables = dict(
        zip(
            input_names,
            run_concurrently(spark, lambda name: source_tables[name], input_names),
        )
    )
    warehouse.started.append(run.to_record())

    metadata = {
        "refresh": run.refresh,
        "run": run.number,
        "load_date": str(run.options.load_date),
    }
    builder = TableBuilder(spark, input_tables, warehouse, run.options)
    loaded: set[str] = set()

    def build_and_publish(name: str) -> None:
        metrics = WriteMetrics(
            TABLES[name], warehouse.last_keys(TABLES[name].parents.values())
        )

        def audit(staged_df: DataFrame) -> CommitMetadata:
            if run.audited:
                audit_table(staged_df, name, warehouse, metrics)
            return {WRITE_METRICS_KEY: metrics.summary()}

        observed_df = metrics.watch(builder.build(name, loaded))
        warehouse.table(name).replace(
            observed_df, metadata, audit=audit, sparing=active_versions[name]
        )
        loaded.add(name)
        logger.info("Finished %s", name)

    for stage in LOAD_STAGES:
        # Run the daily fact's stage serially so that it can reuse the hourly fact's rows.
        # It repeats the joins only when those rows are unavailable.
        max_workers = 1 if DAILY in stage else len(stage)
        run_concurrently(
            spark,
            build_and_publish,
            (name for name in stage if name in pending),
            max_workers,
        )
        warehouse.require(name for name in stage if name in run.tables)
    warehouse.completed.append(run.to_record())
