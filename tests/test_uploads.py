"""Tests for ingesting text lines uploaded from offline handheld devices."""

from tests.support import sort_rows
from waybill.sources.tables import StoredTable
from waybill.sources.uploads import ingest_uploads

# Synthetic lines, most of them deliberately malformed, mapped to their expected validation status.
EXPECTED_STATUS_BY_LINE = {
    " 7 , 04 , 2024-02-29 , 23:59:59.9 ": "ok",
    "7,4,2024-02-29": "bad_shape",
    None: "bad_shape",
    "service_id,status_id,date,time": "bad_number",
    "7,4,2023-02-29,24:00:00": "bad_date",
    "7,4,2024-02-29,": "bad_time",
}


def test_deduplicates_overlapping_batches_and_quarantines_bad_lines(
    spark, make_source, tmp_path
):
    lines = list(enumerate([*EXPECTED_STATUS_BY_LINE, *EXPECTED_STATUS_BY_LINE]))
    for batch in (lines[:8], lines[3:], lines[3:]):
        ingested_df = ingest_uploads(
            spark, make_source(status_uploads=batch), str(tmp_path)
        )

    expected = [
        (upload_id, line, EXPECTED_STATUS_BY_LINE[line]) for upload_id, line in lines
    ]
    assert sort_rows(ingested_df.select("upload_id", "verdict")) == [
        row[::2] for row in expected
    ]
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert sort_rows(quarantine_df.select("upload_id", "raw_line", "verdict")) == [
        row for row in expected if row[2] != "ok"
    ]
    accepted_df = StoredTable(spark, f"{tmp_path}/accepted").read().drop("status_date")
    assert sort_rows(accepted_df) == [(0, 7, 4, "23:59:59"), (6, 7, 4, "23:59:59")]
