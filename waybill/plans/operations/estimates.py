"""Sketch-based approximations of aggregates that need a large shuffle to compute exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
)

from waybill.functions.clock import month_start
from waybill.plans.lifecycle import (
    unpivot_phase_durations,
    service_lifecycles,
    get_services_with_milestones,
)
from waybill.runtime import new_work_dir
from waybill.sources.operational import Source, open_source
from waybill.sources.tables import StoredTable

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

# HyperLogLog with 2**14 registers: at most 16 kB, with a standard error of 0.8%.
HLL_PRECISION = 14
DISTINCT_COUNT_COLUMNS = {"customers": "customer_id", "couriers": "courier_id"}

SKETCH_MERGE_GROUPS = 256


def approx_phase_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each phase's duration, per start month."""
    started_services = service_lifecycles(spark, source).filter(isnotnull("started_at"))
    estimates = percentile_approx(
        "seconds", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        unpivot_phase_durations(
            started_services, month_start(col("started_at")).alias("month_start")
        )
        .groupBy("month_start", "phase")
        .agg(
            count("*").alias("services"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def build_daily_activity_sketches(started_services: DataFrame) -> DataFrame:
    """Count services and build HLL sketches of their customers and couriers, per start date."""
    return started_services.groupBy(to_date("started_at").alias("day")).agg(
        count("*").alias("services"),
        *(
            hll_sketch_agg(key, HLL_PRECISION).alias(name)
            for name, key in DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def estimate_active_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers and couriers per month and year."""

    def estimate_distinct(sketch_column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_column)).alias(
            f"active_{sketch_column}"
        )

    year = format_string("%04d", F.year("day"))
    month = format_string("%04d-%02d", F.year("day"), F.month("day"))
    return (
        sketches.withColumn("period_label", explode(array(month, year)))
        .groupBy("period_label")
        .agg(
            F.sum("services").alias("services"),
            *map(estimate_distinct, DISTINCT_COUNT_COLUMNS),
        )
    )


def approx_active_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the daily sketches, and estimate active customers and couriers from them alone."""
    sketch_table = StoredTable(
        spark, target or new_work_dir(spark, "activity-sketches")
    )
    started_services = get_services_with_milestones(
        open_source(spark, source), "started_at"
    )
    sketch_table.replace(build_daily_activity_sketches(started_services))
    return estimate_active_per_period(sketch_table.read())


def approx_frequent_incidents(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find incident descriptions with a frequency of at least ``min_share``, using bounded sketches.

    The frequent-items sketch's error is below ``min_share / 4``, so every qualifying description is
    reported, and none below ``min_share / 2``. Per-partition sketches are merged in two stages so
    that no single task receives all of them.
    """
    max_candidates = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    return (
        open_source(spark, source)["incidents"]
        .filter(isnotnull("description"))
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(
                f"approx_top_k_accumulate(description, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("described"),
        )
        # Group by a constant, because an ungrouped merge fails on an empty partition.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("described").alias("described"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "described"
        )
        .filter(col("count") >= col("described") * (0.75 * min_share))
        .select(
            col("item").alias("description"),
            col("count").alias("estimated_occurrences"),
        )
    )
