"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Mapping
from contextlib import closing
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from waybill.runtime import jvm_class


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()


class Journal(Folder):
    """An append-only log of JSON records, each written atomically."""

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        sequence_number = self._last_number()
        if not sequence_number:
            return None
        stream = self._files.open(self._record_path(sequence_number))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, record: Mapping[str, Any]) -> None:
        """Write a record to a temporary file, then rename it to the next sequence number."""
        final_path = self._record_path(self._last_number() + 1)
        temp_path = self._path.suffix(f"/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise OSError(
                f"Could not add {final_path.toString()}; is another job writing there?"
            )

    def _last_number(self) -> int:
        sorted_files = self._files.globStatus(self._path.suffix("/*.json"))
        if not sorted_files:
            return 0
        return int(sorted_files[-1].getPath().getName().removesuffix(".json"))

    def _record_path(self, sequence_number: int) -> JavaObject:
        return self._path.suffix(f"/{sequence_number:08d}.json")


def read_parquet_column_names(scan_df: DataFrame) -> list[str]:
    """Read column names from the footer of a Parquet scan's first file, without a Spark job."""
    input_files = scan_df._jdf.inputFiles()
    if not input_files:
        return scan_df.columns
    get_class = partial(jvm_class, scan_df.sparkSession)
    path = get_class("org.apache.hadoop.fs.Path")(
        get_class("java.net.URI")(input_files[0])
    )
    hadoop_conf = scan_df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    file = get_class("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
        path, hadoop_conf
    )
    options = (
        get_class("org.apache.parquet.HadoopReadOptions").builder(hadoop_conf).build()
    )
    with closing(
        get_class("org.apache.parquet.hadoop.ParquetFileReader").open(file, options)
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
