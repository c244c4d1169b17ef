"""Tests for paginated sorted lists, checked against slices of the sorted values."""

import random

import pytest
from pyspark.sql.functions import col, floor

from tests.support import (
    make_df,
    sort_rows,
    largest_partition_share,
    disable_broadcast_joins,
)
from waybill.operators.groups import collect_sorted_pages
from waybill.plans.operations.flow import incident_timeline_pages, incident_timelines


def paginate(df, page_size: int):
    return collect_sorted_pages(
        df, ["g"], "v", "listed", size=page_size, block=floor(col("v") / 10)
    )


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_pages_match_slices_of_sorted_values(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.choice([None, 1, 2]), rng.choice([None, *range(-30, 30)]))
        for _ in range(300)
    ]
    rows += [(1, 5)] * 40 + [(3, None)]
    expected = []
    for group in (None, 1, 2):
        values = sorted(v for g, v in rows if g == group and v is not None)
        starts = range(0, len(values), size)
        expected += [
            (group, n, values[start : start + size])
            for n, start in enumerate(starts, 1)
        ]
    actual_df = paginate(make_df(spark, "g bigint, v bigint", rows), size)
    assert sort_rows(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("value", ["id", "0"])
def test_large_group_is_split_across_partitions(spark, value):
    with disable_broadcast_joins(spark):
        pages_df = paginate(
            spark.range(40_000).selectExpr("1 AS g", f"{value} AS v"), 100
        )
        assert pages_df.count() == 400 and largest_partition_share(pages_df) < 0.25


def test_zero_page_size_raises(spark):
    with pytest.raises(ValueError, match="at least one"):
        paginate(make_df(spark, "g bigint, v bigint", []), 0)


def test_concatenated_pages_match_service_timeline(spark, awkward):
    timelines = {}
    pages = sort_rows(incident_timeline_pages(spark, awkward, page_size=2))
    for service_id, _, times, *_ in pages:
        timelines.setdefault(service_id, []).extend(times)
    assert len(pages) > len(timelines)
    assert timelines == {
        row[0]: row[1] for row in incident_timelines(spark, awkward).collect()
    }
