"""Courier workload, working hours and delivery pace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from waybill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_wall_second,
    date_to_epoch_seconds,
    to_wall_second,
)
from waybill.operators.intervals import (
    HOURS_PER_WEEK,
    compute_coverage_by_week_hour,
    compute_concurrency_changes,
)
from waybill.operators.joins import HotKeys, join_null_safe, join_lookup
from waybill.operators.percentiles import trim_outliers
from waybill.operators.shaping import explode_records
from waybill.plans.lifecycle import (
    Status,
    get_timed_deliveries,
    get_reached_milestones,
    get_timed_events,
)
from waybill.plans.warehouse.model import DEFAULT_OPTIONS
from waybill.runtime import materialize
from waybill.sources.operational import Source, Tables, open_source

# The statuses that couriers report themselves; the office starts and closes a service.
COURIER_STATUSES = (
    Status.ASSIGNED,
    Status.INCIDENT,
    Status.PICKED_UP,
    Status.DELIVERED,
)
ITERATIONS_PER_CHECKPOINT = 3


def get_assignment_intervals(tables: Tables) -> DataFrame:
    """Return the assignment-to-delivery interval of each service with a known courier.

    ``start`` and ``end`` are wall-clock seconds, and ``city_id`` is the courier's city.
    """
    couriers = tables["couriers"].select("courier_id", "city_id")
    assigned_services = join_lookup(tables["services"], couriers, "courier_id", "inner")
    milestones = get_reached_milestones(
        tables["status_log"], "assigned_at", "delivered_at"
    )
    return (
        assigned_services.join(
            milestones.filter("assigned_at < delivered_at"), "service_id"
        )
        .withColumn("start", to_wall_second(col("assigned_at")))
        .withColumn("end", to_wall_second(col("delivered_at")))
        .select(*couriers.columns, "start", "end")
    )


def courier_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return each known courier's peak concurrent services, first peak time and total busy seconds."""
    second = col("second")
    concurrency = col("after")
    busy_end = when(concurrency == 0, second).otherwise(0)
    busy_start = when(col("before") == 0, second).otherwise(0)
    return (
        compute_concurrency_changes(
            get_assignment_intervals(open_source(spark, source)), ["courier_id"]
        )
        .groupBy("courier_id")
        .agg(
            F.sum("started").alias("services"),
            F.max(concurrency).alias("peak_services"),
            from_wall_second(max_by(second, struct(concurrency, -second))).alias(
                "peak_at"
            ),
            F.sum(busy_end - busy_start).alias("busy_s"),
        )
    )


def courier_occupancy(
    spark: SparkSession,
    source: Source,
    first_day: date = DEFAULT_OPTIONS.first_day,
    last_day: date = DEFAULT_OPTIONS.last_day,
) -> DataFrame:
    """Compute the share of courier time spent on assignments per city, weekday and hour.

    ``courier_hours`` counts the clock hours in the date range during which each courier was
    employed or busy at any point. ``busy_s`` counts the seconds with at least one active assignment.
    Every city with a courier, including the null city, gets all 168 rows.
    """
    tables = open_source(spark, source)
    start, end = col("start"), col("end")
    assignment_periods = explode_records(
        [
            {"busy": True, "start": start, "end": end},
            {
                "busy": False,
                "start": start - pmod(start, SECONDS_PER_HOUR),
                "end": end + pmod(-end, SECONDS_PER_HOUR),
            },
        ]
    )
    employment_periods = tables["couriers"].select(
        "courier_id",
        "city_id",
        lit(False),
        date_to_epoch_seconds(col("joined_on")),
        date_to_epoch_seconds(col("left_on")) + SECONDS_PER_DAY,
    )
    # greatest() and least() skip nulls, so open-ended periods take the bounds of the date range.
    clipped_bounds = {
        "start": greatest(start, date_to_epoch_seconds(lit(first_day))),
        "end": least(end, date_to_epoch_seconds(lit(last_day)) + SECONDS_PER_DAY),
    }
    periods = (
        get_assignment_intervals(tables)
        .select("courier_id", "city_id", assignment_periods)
        .union(employment_periods)
    )
    coverage = (
        compute_coverage_by_week_hour(
            periods.withColumns(clipped_bounds), ["courier_id"], ["city_id", "busy"]
        )
        .groupBy("city_id", "week_hour")
        .agg(
            expr(f"sum(if(busy, 0, seconds)) DIV {SECONDS_PER_HOUR} AS courier_hours"),
            expr("sum(if(busy, seconds, 0)) AS busy_s"),
        )
    )
    week_hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    grid = (
        tables["couriers"]
        .select("city_id")
        .distinct()
        .withColumn("week_hour", week_hours)
    )
    return (
        join_null_safe(grid, coverage, grid.columns, "left")
        .fillna(0, ["courier_hours", "busy_s"])
        .selectExpr(
            "city_id",
            "int(week_hour DIV 24) AS weekday",
            "week_hour % 24 AS hour",
            "courier_hours",
            "busy_s",
            f"try_divide(busy_s, {SECONDS_PER_HOUR} * courier_hours) AS occupancy",
        )
    )


def courier_shifts(
    spark: SparkSession, source: Source, max_gap_s: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize known couriers' log activity into shifts, split at gaps longer than ``max_gap_s``.

    Events are bucketed into time slots sized so that no such gap fits inside one. The window then
    runs over a courier's slots, so its size stays small regardless of how many rows they log.
    """
    tables = open_source(spark, source)
    slot_activity = materialize(
        get_timed_events(tables["status_log"], COURIER_STATUSES)
        .groupBy("service_id", floor(col("second") / (max_gap_s + 1)).alias("slot"))
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("rows"),
        )
        .join(
            tables["services"].select("service_id", "courier_id").dropna(), "service_id"
        )
    )

    courier_window = Window.partitionBy("courier_id").orderBy("slot")
    gap_s = col("first") - lag("last").over(courier_window)
    shifts = (
        slot_activity.groupBy("courier_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("after_break", gap_s > max_gap_s)
        .select(
            "courier_id",
            "slot",
            count_if("after_break").over(courier_window).alias("shift"),
        )
    )
    return (
        join_lookup(slot_activity, shifts, ["courier_id", "slot"], "inner")
        .groupBy("courier_id", "shift")
        .agg(
            from_wall_second(F.min("first")).alias("shift_start"),
            from_wall_second(F.max("last")).alias("shift_end"),
            F.sum("rows").alias("log_rows"),
            count_distinct("service_id").alias("services"),
        )
        .drop("shift")
        .join(tables["couriers"].select("courier_id"), "courier_id")
    )


def usual_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return deliveries within their courier's upper outlier threshold, included as ``fence_s``."""
    deliveries = materialize(
        get_timed_deliveries(open_source(spark, source))
        .filter(isnotnull("courier_id"))
        .select("service_id", "courier_id", "delivery_s")
    )
    inliers = trim_outliers(deliveries, ["courier_id"], "delivery_s")
    return inliers.select(*deliveries.columns, col("fence").alias("fence_s"))


def courier_adjusted_pace(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Compute couriers' raw and site-adjusted delivery times relative to the overall geometric mean.

    Log delivery time is decomposed into courier and site effects by backfitting: each is estimated
    in turn from the other's residuals. A pace below 1 is faster than average. Iterations read one
    pre-aggregated row per courier and site rather than individual services.
    """
    log_time = log("delivery_s")
    pair_stats = materialize(
        get_timed_deliveries(open_source(spark, source))
        .filter(isnotnull("courier_id") & isnotnull("site_id"))
        .groupBy("courier_id", "site_id")
        .agg(count("*").alias("services"), F.sum(log_time).alias("total"))
    )
    (mean_log_time,) = pair_stats.agg(F.sum("total") / F.sum("services")).first()
    pair_stats = pair_stats.withColumn(
        "total", col("total") - col("services") * (mean_log_time or 0.0)
    )
    hot_keys = {key: HotKeys(pair_stats, key) for key in ("courier_id", "site_id")}

    def estimate_effects(group_key: str, other_effects: DataFrame) -> DataFrame:
        join_key = other_effects.columns[0]
        residual_sum = F.sum(col("total") - col("services") * col("effect"))
        joined = join_lookup(
            pair_stats, other_effects, join_key, "inner", hot_keys[join_key]
        )
        return joined.groupBy(group_key).agg(
            (residual_sum / F.sum("services")).alias("effect")
        )

    raw_effects = pair_stats.groupBy("courier_id").agg(
        F.sum("services").alias("services"),
        (F.sum("total") / F.sum("services")).alias("raw"),
    )
    adjusted_effects = raw_effects.select("courier_id", col("raw").alias("effect"))
    for iteration in range(1, iterations):
        adjusted_effects = estimate_effects(
            "courier_id", estimate_effects("site_id", adjusted_effects)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            adjusted_effects = materialize(adjusted_effects)
    return raw_effects.join(adjusted_effects, "courier_id").select(
        "courier_id",
        "services",
        exp("raw").alias("raw_pace"),
        exp("effect").alias("adjusted_pace"),
    )
