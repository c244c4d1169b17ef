"""Helpers for running vectorised Python over DataFrame partitions in size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill.llm.corpus import sanitized_text
from waybill.llm.expressions import column_named

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2_000_000
COUNTERS_PER_ROW = 4096

Batches = Iterable[pa.RecordBatch]


def configure_workers(spark: SparkSession) -> None:
    """Configure the session so that Python workers can run this package's code.

    Adds the driver's package root to the workers' ``PYTHONPATH``, which is enough in local mode.
    On a cluster, install the package or ship it with ``--py-files``. Also sets a small Arrow batch
    size unless one is already configured, since each batch is held several times off-heap.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (root := str(Path(__file__).resolve().parents[2])) not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow``, dropping empty batches and splitting oversized ones.

    A single-row batch cannot be split, so it may be arbitrarily large.
    """

    def process_partition(batches: Batches) -> Batches:
        yield from func(_split_large_batches(batches))
        # The idle worker process stays alive, so release its memory for other stages.
        pa.default_memory_pool().release_unused()

    configure_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _split_large_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > 1.5 * MAX_BATCH_BYTES:
            yield from _split_large_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    new_cols_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns in ``new_cols_ddl`` by applying ``func`` to each batch of ``input_col``.

    Spark cannot prune columns through Python, so ``keep`` lists those to retain (default: all).
    """
    new_schema = StructType.fromDDL(new_cols_ddl)
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in new_schema.names
    ]
    input_df = df.select(*map(column_named, passthrough_cols), input_col)
    schema = StructType(input_df.schema.fields[:-1] + new_schema.fields)

    def append_columns(batches: Batches) -> Batches:
        for batch in batches:
            *passthrough_arrays, values = batch.columns
            yield pa.record_batch([*passthrough_arrays, *func(values)], schema.names)

    return map_partitions(
        input_df.toDF(*(f"c{i}" for i in range(len(passthrough_cols) + 1))),
        append_columns,
        schema,
    )


def count_slots(
    documents: DataFrame, get_slots: Callable[[pa.Array], np.ndarray], num_slots: int
) -> np.ndarray:
    """Count how often ``get_slots`` returns each index below ``num_slots`` across all texts.

    Each task accumulates one array of partial counts. These are summed in parallel by chunk, so
    the driver collects only ``num_slots`` counters regardless of the number of tasks.
    """
    shape = (-(-num_slots // COUNTERS_PER_ROW), COUNTERS_PER_ROW)
    schema = "piece bigint, counts binary"

    def serialize_counts(counts: np.ndarray) -> Batches:
        if len(chunk_ids := np.flatnonzero(counts.any(axis=1))):
            yield pa.record_batch(
                {"piece": chunk_ids, "counts": [counts[i].tobytes() for i in chunk_ids]}
            )

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            np.add.at(counts.reshape(-1), get_slots(batch.column(0)), 1)
        return counts

    def merge_counts(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                counts[row["piece"]] += np.frombuffer(row["counts"], np.int64)
        return counts

    texts = documents.select(sanitized_text().alias("text"))
    partial_counts = map_partitions(
        texts, lambda batches: serialize_counts(count_partition(batches)), schema
    )
    total_counts = map_partitions(
        partial_counts.repartition("piece"),
        lambda batches: serialize_counts(merge_counts(batches)),
        schema,
    )
    return merge_counts(total_counts.toArrow().to_batches()).reshape(-1)[:num_slots]
