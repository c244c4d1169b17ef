"""Backfill a copy of the daily fact table that is partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from waybill.functions.clock import month_start
from waybill.plans.lifecycle import (
    Status,
    event_time,
    is_valid_event,
    get_reached_milestones,
)
from waybill.plans.warehouse.build import resolve_dependencies
from waybill.plans.warehouse.facts import build_demand_rows_from_starts
from waybill.plans.warehouse.model import DAILY, DIMENSIONS, TABLES
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.runtime import materialize
from waybill.sources.files import Folder
from waybill.sources.operational import Source, open_source, require_columns
from waybill.sources.partitioned import sync_partitions

REQUIRED_DIMENSIONS = [
    name for name in DIMENSIONS if name in resolve_dependencies([DAILY])
]


def backfill_daily_fact(
    warehouse: StoredWarehouse, source: Source, folder: str, since: date | None = None
) -> DataFrame:
    """Sync the monthly partitions in ``folder`` with the log, rewriting only those that changed.

    Routine runs pass ``since`` to reprocess only services with a start event logged on or after
    that date, and to compare only their old and new partitions. Without it, the full history is
    reprocessed, which also picks up dimension changes.

    Dimension keys and the link strategy come from ``warehouse``. Rows have no surrogate key or
    load date of their own, because one late-arriving service would change those in every
    partition. Returns the sync result for each month.
    """
    spark = warehouse.spark
    tables = open_source(spark, source)
    services_df = tables["services"]
    log_df = tables["status_log"]
    if since is None or not Folder(spark, folder).exists():
        fact_df = _build_backfill_rows(
            services_df, get_reached_milestones(log_df, "started_at"), warehouse
        )
        return sync_partitions(fact_df, folder, "month_start")

    require_columns(tables, ["status_log.logged_at"])
    late_starts_df = materialize(
        log_df.filter(is_valid_event([Status.STARTED]))
        .groupBy("service_id")
        .agg(
            F.min(event_time()).alias("started_at"),
            F.max("logged_at").alias("arrived_at"),
        )
        .filter(to_date("arrived_at") >= since)
    )
    headers_df = materialize(services_df.join(late_starts_df, "service_id", "semi"))
    rebuilt_df = materialize(
        _build_backfill_rows(headers_df, late_starts_df, warehouse)
    )

    stored_df = spark.read.schema(rebuilt_df.schema).parquet(folder)
    affected_df = stored_df.join(late_starts_df, "service_id", "semi").unionByName(
        rebuilt_df
    )
    months = [
        row.month_start
        for row in affected_df.select("month_start").distinct().collect()
    ]
    unchanged_df = stored_df.filter(col("month_start").isin(months)).join(
        late_starts_df, "service_id", "anti"
    )
    return sync_partitions(
        rebuilt_df.unionByName(unchanged_df), folder, "month_start", only=months
    )


def _build_backfill_rows(
    services_df: DataFrame, starts_df: DataFrame, warehouse: StoredWarehouse
) -> DataFrame:
    return build_demand_rows_from_starts(
        services_df, starts_df, warehouse, warehouse.options.link
    ).select(
        *TABLES[DAILY].parents,
        "service_id",
        col("service_count").cast("long"),
        month_start(col("started_at")).alias("month_start"),
    )
