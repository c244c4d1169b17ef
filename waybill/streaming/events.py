"""Streaming event tables: a deduplicated event log, hourly activity and an incident feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, to_date

from waybill.functions.clock import hour_start
from waybill.operators.joins import join_lookup
from waybill.plans.lifecycle import is_valid_event, get_timed_events
from waybill.sources.tables import CommitMetadata, StoredTable
from waybill.streaming.job import StreamJob, deduplicate_stream, is_batch_committed


class CleanEvents(StreamJob):
    """Deduplicates events, regardless of how often or how late they are redelivered.

    Rows without a service, a lifecycle code or an event time go to :attr:`quarantine` unchanged.
    """

    @property
    def quarantine(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.target}/quarantine")

    def changes(self, stream: DataFrame) -> DataFrame:
        events = deduplicate_stream(
            get_timed_events(stream).drop("second"), self.has_timed_sightings()
        )
        invalid_events = stream.filter(~is_valid_event().eqNullSafe(True)).select(
            struct("*").alias("raw")
        )
        return events.unionByName(invalid_events, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        batch_df = self.settle(batch_df)
        if not is_batch_committed(self.quarantine, notes):
            self.quarantine.append(
                batch_df.filter(isnotnull("raw")).select("raw.*"), notes
            )
        self.table.append(batch_df.filter(isnotnull("event_at")).drop("raw"), notes)


class HourlyActivity(StreamJob):
    """Counts log rows and distinct known services per clock hour and status.

    Each batch increments an hour's stored counts by its rows and the services new to that hour.
    """

    KEY = ("hour_start", "status_id")

    def changes(self, stream: DataFrame) -> DataFrame:
        hourly_events = get_timed_events(stream).select(
            hour_start(col("event_at")).alias("hour_start"), "status_id", "service_id"
        )
        row_increments = hourly_events.selectExpr("*", "1 AS log_rows", "0 AS services")
        new_services = deduplicate_stream(hourly_events, self.has_timed_sightings())
        return row_increments.unionByName(
            new_services.selectExpr("*", "0 AS log_rows", "1 AS services")
        )

    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        sum_exprs = [F.sum(column).alias(column) for column in ("log_rows", "services")]
        increments = self.settle(
            batch_df.groupBy(*self.KEY, "service_id").agg(*sum_exprs)
        )
        service_ids = self.fixed_tables()["services"].select("service_id")
        counts = increments.join(service_ids, "service_id").drop("service_id")
        if self.table.exists():
            changed_keys = increments.select(*self.KEY).distinct()
            counts = counts.unionByName(
                self.table.read().join(changed_keys, list(self.KEY), "semi")
            )
        self.table.upsert(counts.groupBy(*self.KEY).agg(*sum_exprs), self.KEY, notes)


class IncidentFeed(StreamJob):
    """Appends incidents for known services as they arrive, enriched with customer details."""

    arriving_table = "incidents"

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("incident_date", to_date("occurred_at"))

    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        tables = self.fixed_tables()
        services = tables["services"].select("service_id", "customer_id")
        customers = tables["customers"].select("customer_id", "customer_name")
        matched_df = join_lookup(batch_df, services, "service_id", "inner")
        enriched_df = join_lookup(matched_df, customers, "customer_id").select(
            "incident_id",
            "service_id",
            "customer_id",
            "customer_name",
            "incident_date",
            "incident_type_id",
            "description",
        )
        self.table.append(enriched_df, notes)
