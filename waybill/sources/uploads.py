"""Parse and ingest text status lines uploaded by offline handheld devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    trim,
    when,
)

from waybill.functions.clock import parse_date, truncate_to_second
from waybill.functions.numbers import parse_id
from waybill.operators.shaping import explode_records
from waybill.runtime import run_concurrently, new_work_dir
from waybill.sources.operational import Source, open_source
from waybill.sources.tables import StoredTable

ACCEPTED_STATUS = "ok"

# Parser for each comma-separated field, in the order the fields appear in a line.
FIELD_PARSERS = {
    "service_id": parse_id,
    "status_id": parse_id,
    "status_date": parse_date,
    "status_time": truncate_to_second,
}


def split_fields(uploads: DataFrame) -> DataFrame:
    """Add a trimmed string column per field; all are null unless there are exactly four fields."""
    # A generator is evaluated once per row; a plain expression would be inlined at each reference.
    split_df = uploads.select(
        "*", explode_records([{"_parts": split("raw_line", ",")}])
    )
    is_complete = size("_parts") == len(FIELD_PARSERS)
    raw_fields = {
        name: when(is_complete, trim(get("_parts", i)))
        for i, name in enumerate(FIELD_PARSERS)
    }
    return split_df.withColumns(raw_fields).drop("_parts")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add the four typed fields and a ``verdict``. Malformed fields become null and never raise."""
    parsed_fields = {name: parse(col(name)) for name, parse in FIELD_PARSERS.items()}
    parsed_df = split_fields(uploads).select(
        *uploads.columns,
        explode_records([{"_complete": isnotnull("service_id"), **parsed_fields}]),
    )
    verdict = (
        when(~col("_complete"), "bad_shape")
        .when(isnull("service_id") | isnull("status_id"), "bad_number")
        .when(isnull("status_date"), "bad_date")
        .when(isnull("status_time"), "bad_time")
        .otherwise(ACCEPTED_STATUS)
    )
    return parsed_df.withColumn("verdict", verdict).drop("_complete")


def ingest_uploads(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write valid lines to ``<target>/accepted`` and invalid lines to ``<target>/quarantine``.

    Quarantined rows retain the raw line and its verdict. Both tables are upserted on ``upload_id``,
    so reruns and overlapping deliveries create no duplicates. Returns the union of both tables.
    """
    target = target or new_work_dir(spark, "uploads")
    accepted = StoredTable(spark, f"{target}/accepted")
    quarantine = StoredTable(spark, f"{target}/quarantine")

    parsed_df = parse_uploads(open_source(spark, source)["status_uploads"])
    is_valid = col("verdict") == ACCEPTED_STATUS
    updates_by_table = {
        accepted: parsed_df.filter(is_valid).select("upload_id", *FIELD_PARSERS),
        quarantine: parsed_df.filter(~is_valid),
    }
    run_concurrently(
        spark,
        lambda table: table.upsert(updates_by_table[table], ["upload_id"]),
        updates_by_table,
    )

    accepted_df = accepted.read().withColumn("verdict", lit(ACCEPTED_STATUS))
    return accepted_df.unionByName(quarantine.read().select(*accepted_df.columns))
