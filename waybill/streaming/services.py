"""Streaming tables with one row per service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

from waybill.functions.clock import SECONDS_PER_MINUTE, add_seconds
from waybill.plans import lifecycle
from waybill.sources.operational import Source
from waybill.sources.tables import CommitMetadata
from waybill.streaming.job import StreamJob


class ServiceSnapshot(StreamJob):
    """Tracks each known service's milestones, durations and incident count, including late data."""

    def changes(self, stream: DataFrame) -> DataFrame:
        return lifecycle.aggregate_status_log(stream)

    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        enriched_df = lifecycle.with_customer_and_courier(
            self.settle(batch_df), self.fixed_tables()["services"]
        )
        snapshot_df = lifecycle.with_durations(enriched_df).select(
            "service_id", "customer_id", "courier_id", *lifecycle.MEASURES
        )
        self.table.upsert(snapshot_df, ["service_id"], notes)


class OverdueAssignments(StreamJob):
    """Tracks services not assigned a courier within ``limit_s`` seconds of their request.

    The stream's clock is the high-water mark of ``logged_at``, committed with every batch. The
    table stores late-assigned and unassigned services; reads return an unassigned one once the
    clock passes its deadline. A service can therefore become overdue with no rewrite or new event.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        source: Source,
        target: str,
        limit_s: int = 30 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, inbox, source, target)
        self.limit_s = limit_s

    def changes(self, stream: DataFrame) -> DataFrame:
        # Do not filter here: rows with an unknown status code or service still advance the clock.
        return (
            stream.withColumn("event_at", lifecycle.event_time())
            .groupBy("service_id")
            .agg(
                *lifecycle.milestone_aggregates(["started_at", "assigned_at"]),
                F.max("logged_at").alias("logged_at"),
            )
        )

    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        batch_df = self.settle(batch_df)
        (high_water_mark,) = batch_df.agg(
            greatest(F.max("logged_at"), self._clock()).cast("string")
        ).first()
        started_df = (
            batch_df.filter(isnotnull("started_at"))
            .join(self.fixed_tables()["services"].select("service_id"), "service_id")
            .withColumn("due_at", add_seconds(col("started_at"), self.limit_s))
            .select("service_id", "started_at", "due_at", "assigned_at")
        )
        is_on_time = col("assigned_at") <= col("due_at")
        self.table.upsert(
            started_df,
            ["service_id"],
            {**notes, "clock": high_water_mark},
            delete_if=is_on_time,
        )

    def read(self) -> DataFrame:
        is_assigned = isnotnull("assigned_at")
        return (
            self.table.read()
            .filter(is_assigned | (col("due_at") < self._clock()))
            .withColumn(
                "reason", when(is_assigned, "assigned_late").otherwise("unassigned")
            )
        )

    def _clock(self) -> Column:
        return lit(self.table.notes().get("clock")).cast("timestamp_ntz")
