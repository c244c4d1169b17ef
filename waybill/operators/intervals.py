"""Sweep-line coverage of overlapping intervals, without pairwise comparison or interval splitting.

Times are wall-clock seconds since 1970. Intervals are half-open: ``[start, end)``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    try_element_at,
)

from waybill.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, SECONDS_PER_WEEK
from waybill.operators.shaping import explode_records
from waybill.operators.windows import sum_before, with_running_aggregates
from waybill.runtime import materialize

HOURS_PER_WEEK = SECONDS_PER_WEEK // SECONDS_PER_HOUR
# Each task sorts a group's changes in blocks of 2**18 seconds (about three days).
_BLOCK_BITS = 18
_FIRST_MONDAY_OFFSET = 4 * SECONDS_PER_DAY


def compute_concurrency_changes(intervals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each ``second`` at which a group's intervals start or end, ignoring empty intervals.

    Each row counts the intervals ``started`` at that second and those active ``before`` and ``after``
    it. Starts add 1 and ends add -1 to a running sum, so groups of any size are spread across tasks.
    """
    endpoints = explode_records(
        [{"second": col("start"), "step": 1}, {"second": col("end"), "step": -1}]
    )
    changes = materialize(
        intervals.filter(col("start") < col("end"))
        .select(*by, endpoints)
        .groupBy(*by, "second")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("started"))
    )
    block = shiftright("second", _BLOCK_BITS)
    active_before = sum_before(col("change"))
    return (
        with_running_aggregates(
            changes, by=by, order="second", block=block, before=active_before
        )
        .fillna(0, ["before"])
        .withColumn("after", col("before") + col("change"))
        .drop("change")
    )


def compute_coverage_by_week_hour(
    intervals: DataFrame, merge_by: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Sum covered ``seconds`` by ``group_by`` and ``week_hour`` (0 is Monday 00:00).

    Within a group, overlapping intervals with the same ``merge_by`` keys count once. Null keys form
    their own group.

    An interval's contribution to an hour of the week is that hour's cumulative time at the end minus
    its cumulative time at the start. Only endpoints are aggregated, regardless of interval length.
    """
    changes = compute_concurrency_changes(intervals, [*group_by, *merge_by])
    sign = (col("after") == 0).cast("int") - (col("before") == 0).cast("int")
    since_monday_s = col("second") - _FIRST_MONDAY_OFFSET
    endpoint_totals = (
        changes.filter(sign != 0)
        .groupBy(
            *group_by,
            (pmod(since_monday_s, SECONDS_PER_WEEK) / SECONDS_PER_HOUR)
            .cast("int")
            .alias("week_hour")
        )
        .agg(
            F.sum(sign).alias("ends"),
            F.sum(sign * floor(since_monday_s / SECONDS_PER_WEEK)).alias("weeks"),
            F.sum(sign * pmod(since_monday_s, SECONDS_PER_HOUR)).alias("within"),
        )
    )
    week_hours = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("week_hour")
    totals_by_hour = map_from_entries(
        collect_list(struct("week_hour", struct("ends", "within")))
    )
    hourly_df = (
        endpoint_totals.groupBy(*group_by)
        .agg(F.sum("weeks").alias("weeks"), totals_by_hour.alias("found"))
        .select("*", week_hours)
        .select(
            *group_by,
            "week_hour",
            "weeks",
            try_element_at("found", "week_hour").alias("own")
        )
        .select(*group_by, "week_hour", "weeks", "own.*")
        .fillna(0, ["ends", "within"])
    )
    reverse_cumsum = F.sum("ends").over(
        Window.partitionBy(*group_by).orderBy(desc("week_hour"))
    )
    whole_hours = col("weeks") + reverse_cumsum - col("ends")
    return hourly_df.select(
        *group_by,
        "week_hour",
        (whole_hours * SECONDS_PER_HOUR + col("within")).alias("seconds")
    )
