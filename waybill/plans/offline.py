"""Service lifecycle milestones that include uploads from offline handheld devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from waybill.operators.shaping import union_labeled
from waybill.plans.lifecycle import (
    Status,
    aggregate_status_log,
    has_status,
    with_customer_and_courier,
)
from waybill.sources.operational import Source, open_source
from waybill.sources.uploads import ACCEPTED_STATUS, FIELD_PARSERS, parse_uploads


def milestones_with_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each known service's milestones from the union of the log and accepted uploads.

    Each accepted line is treated as a log row. Neither source takes precedence, and an incident in
    both is counted twice. ``uploaded_rows`` and ``uploaded_incidents`` count only uploaded rows.
    """
    tables = open_source(spark, source)
    accepted = parse_uploads(tables["status_uploads"]).filter(
        col("verdict") == ACCEPTED_STATUS
    )
    feeds = {
        "log": tables["status_log"].select(*FIELD_PARSERS),
        "upload": accepted.select(*FIELD_PARSERS),
    }
    is_upload = col("origin") == "upload"
    milestones = aggregate_status_log(
        union_labeled(feeds, "origin"),
        count_if(is_upload).alias("uploaded_rows"),
        count_if(is_upload & has_status(Status.INCIDENT)).alias("uploaded_incidents"),
    )
    return with_customer_and_courier(milestones, tables["services"])
