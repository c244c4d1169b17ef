"""Spark runtime utilities: shared work directories, lineage truncation and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaClass
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_CONFIG_LOCK = threading.RLock()
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="waybill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/waybill/{prefix}-{uuid.uuid4().hex}"


def jvm_class(spark: SparkSession, name: str) -> JavaClass:
    """Resolve a fully qualified Java class name in one Py4J call instead of one per package."""
    return getattr(spark._jvm, name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, truncating its lineage.

    The result survives executor loss, and downstream joins are planned from its actual size. Each
    call writes to a new directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    staging_dir = new_work_dir(spark, "stage")
    df.write.parquet(staging_dir, mode="errorifexists")
    hadoop_path = jvm_class(spark, "org.apache.hadoop.fs.Path")(staging_dir)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(staging_dir)
    _CLEANUP_CALLBACKS[materialized_df] = lambda: fs.delete(hadoop_path, True)
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. No-op for any other DataFrame."""
    if cleanup := _CLEANUP_CALLBACKS.pop(df, None):
        cleanup()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block. A lock serializes blocks across threads."""
    with _CONFIG_LOCK:
        previous = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
