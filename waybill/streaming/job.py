"""Shared streaming infrastructure: the file source, checkpointing and exactly-once writes.

Log rows can arrive months late and must still be counted, so no job sets a watermark. State is
therefore never evicted, and is kept on disk in RocksDB. Each micro-batch updates and writes only
the affected keys, but rescans the static tables it joins to.

An aggregation holds all of a batch's keys for a state partition in memory. The partition count is
therefore sized to the input, and an oversized backlog is processed in several batches.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from waybill.runtime import session_settings, shuffle_partitions
from waybill.sources.files import Folder, Journal
from waybill.sources.operational import SCHEMAS, Source, Tables, open_source
from waybill.sources.tables import CommitMetadata, StoredTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Bytes of Parquet input per state partition in each micro-batch.
BATCH_BYTES_PER_PARTITION = 16 * 2**20
# The state partition count cannot change later, so size it for this multiple of the first backlog.
PARTITION_HEADROOM_FACTOR = 4


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a stream.

    Without an ``interval`` such as ``"5 minutes"``, the stream processes available data and stops.
    The first run fixes the state partition count at ``state_partitions`` (by default the shuffle
    partition count), or higher if the backlog requires it. Batch size is derived from that count
    unless ``max_files_per_batch`` is set.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def batch_size(self, num_partitions: int) -> dict[str, int]:
        if self.max_files_per_batch is not None:
            return {"maxFilesPerTrigger": self.max_files_per_batch}
        return {"maxBytesPerTrigger": num_partitions * BATCH_BYTES_PER_PARTITION}

    def settings(self, num_partitions: int) -> dict[str, str]:
        # Changelog checkpointing speeds up batches but slows down restarts, so enable it only
        # for long-running streams.
        return {
            f"{_STATE_STORE}.providerClass": _ROCKSDB,
            f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": str(
                bool(self.interval)
            ),
            f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        }


class StreamJob(ABC):
    """Reads the Parquet files arriving in ``inbox`` and maintains a table under ``target``.

    ``source`` provides the tables for stream-static joins.
    """

    arriving_table = "status_log"

    def __init__(self, spark: SparkSession, inbox: str, source: Source, target: str):
        self.spark = spark
        self.inbox = inbox
        self.source = source
        self.target = target.rstrip("/")
        self.table = StoredTable(spark, f"{self.target}/table")
        self._layout = Journal(spark, f"{self.target}/layout")

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan that emits each micro-batch's changes."""

    @abstractmethod
    def store(self, batch_df: DataFrame, notes: CommitMetadata) -> None:
        """Write one micro-batch to ``self.table``, committing ``notes`` atomically with it."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(self, options: StreamOptions = StreamOptions()) -> StreamingQuery:
        """Start the stream, or resume it from the checkpoint under ``target``."""
        num_partitions = self._state_partitions(options)
        stream = (
            self.spark.readStream.schema(SCHEMAS[self.arriving_table])
            .options(**options.batch_size(num_partitions))
            .parquet(self.inbox)
        )
        with session_settings(self.spark, options.settings(num_partitions)):
            return (
                self.changes(stream)
                .writeStream.outputMode("update")
                .foreachBatch(self._handle)
                .option("checkpointLocation", f"{self.target}/progress")
                .trigger(**options.trigger)
                .start()
            )

    def fixed_tables(self) -> Tables:
        """Reopen the static tables so that a long-running stream sees their current files."""
        return open_source(self.spark, self.source)

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch to Parquet and read it back, so its plan runs exactly once.

        State is committed in that single pass. Downstream queries can then reuse the output and
        are planned adaptively from its actual size.
        """
        staging_path = f"{self.target}/batch"
        batch_df.write.mode("overwrite").parquet(staging_path)
        return self.spark.read.schema(batch_df.schema).parquet(staging_path)

    def has_timed_sightings(self) -> bool:
        """Return whether the stream began with timestamp-based :func:`deduplicate_stream` state."""
        return (self._layout.latest() or {}).get("timed_sightings", True)

    def _state_partitions(self, options: StreamOptions) -> int:
        """Return the existing state's partition count, or size a new one from the backlog."""
        if saved_layout := self._layout.latest():
            return saved_layout["partitions"]
        num_partitions = options.state_partitions or shuffle_partitions(self.spark)
        if Folder(self.spark, f"{self.target}/progress").exists():
            return num_partitions
        inbox = Folder(self.spark, self.inbox)
        backlog_bytes = inbox.size() if inbox.exists() else 0
        num_partitions = max(
            num_partitions,
            math.ceil(
                PARTITION_HEADROOM_FACTOR * backlog_bytes / BATCH_BYTES_PER_PARTITION
            ),
        )
        self._layout.append({"partitions": num_partitions, "timed_sightings": False})
        return num_partitions

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        notes = {"stream": query_id, "batch": batch_id}
        if is_batch_committed(self.table, notes):
            # Spark replays a batch written just before a shutdown; run it only to update state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.store(batch_df, notes)


def is_batch_committed(table: StoredTable, notes: CommitMetadata) -> bool:
    """Return whether ``notes`` identifies the last batch committed to the table.

    Raises ``RuntimeError`` if the checkpoint was lost or rolled back, to prevent double counting.
    """
    last_commit = table.notes()
    if last_commit and (
        last_commit.get("stream") != notes["stream"]
        or last_commit["batch"] > notes["batch"]
    ):
        raise RuntimeError(
            f"The saved progress does not match {table.folder}; use a new target"
        )
    return last_commit.get("batch") == notes["batch"]


def deduplicate_stream(stream: DataFrame, use_timestamps: bool = False) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Rows are checked against state one by one, so no task buffers them at any file or batch size.

    Spark can only restore state with the operator that wrote it. ``use_timestamps`` supports
    streams started with aggregation-based deduplication, where a row is new if all its occurrences
    share one batch timestamp. In that mode, a task holds every distinct row it reads in memory.
    """
    if not use_timestamps:
        return _deduplicate_arrow_batches(stream).dropDuplicates()
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, so a heavily repeated row cannot skew the shuffle."""

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
