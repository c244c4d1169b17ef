"""The checks that follow a load: all reports answered from what was stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from waybill.operators.shaping import union_labeled
from waybill.plans.reports import demand, incidents, performance
from waybill.plans.warehouse.model import DAILY, TABLES
from waybill.plans.warehouse.refresh import open_or_load_warehouse
from waybill.runtime import run_concurrently, new_work_dir
from waybill.sources.operational import Source
from waybill.sources.tables import overwrite_parquet


def weekday_load_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the daily fact's rows per weekday as read back from storage.

    Given an operational source instead of a warehouse, the fact is loaded first.
    """
    return demand.daily_rows_by_weekday(
        spark, open_or_load_warehouse(spark, source, [DAILY])
    )


REPORTS = (
    demand.demand_by_month,
    demand.demand_by_weekday,
    demand.demand_by_hour,
    demand.customer_monthly_demand,
    performance.courier_scorecard,
    demand.top_site_per_customer,
    performance.end_to_end_time,
    performance.phase_bottlenecks,
    incidents.incident_frequency,
    incidents.incident_impact,
    demand.customer_site_demand,
    weekday_load_check,
)


def publish_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each of the twelve reports to ``<output>/<name>``, and return their row counts.

    They are answered from stored tables alone, which also become views for ``spark.sql``. Given
    an operational source instead of a warehouse, a warehouse is loaded first.
    """
    warehouse = open_or_load_warehouse(spark, source, TABLES)
    warehouse.register_views()
    output = output or new_work_dir(spark, "reports")
    reports = {report.__name__: report for report in REPORTS}

    def publish(name: str) -> DataFrame:
        written = overwrite_parquet(reports[name](spark, warehouse), f"{output}/{name}")
        return written.agg(count("*").alias("row_count"))

    counts = run_concurrently(spark, publish, reports)
    return union_labeled(dict(zip(reports, counts)), "report_name")
