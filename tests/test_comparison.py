"""Test warehouse comparison, including shuffle volume and detection of corrupted records."""

import pytest
from pyspark.sql.functions import lit

from tests.datasets import MINIMAL_TABLES, log_rows, write_tables
from tests.support import sort_rows, stage_metric, disable_broadcast_joins
from waybill.operators.shaping import union_all
from waybill.plans.warehouse.comparison import compare_warehouses
from waybill.plans.warehouse.model import DAILY, HOURLY, SNAPSHOT, TABLES
from waybill.plans.warehouse.refresh import load_tables

NUM_SERVICES = 5000


@pytest.fixture(scope="module")
def load(spark, tmp_path_factory):
    def load_warehouse(courier_id: int = 1):
        tables = {
            **MINIMAL_TABLES,
            "couriers": [(courier_id,)],
            "services": [(key, 1, courier_id) for key in range(NUM_SERVICES)],
            "status_log": [
                row
                for key in range(NUM_SERVICES)
                for row in log_rows(key, "1@08:00:00")
            ],
            "incidents": [(1,)],
        }
        return load_tables(
            spark, write_tables(tmp_path_factory.mktemp("source"), **tables), TABLES
        )

    return load_warehouse


@pytest.fixture(scope="module")
def old(load):
    return load()


def test_facts_are_shuffled_once_and_compared_exactly_when_dimensions_match(
    spark, old, load
):
    new = load()
    daily_df = new[DAILY]
    modified_dfs = [
        daily_df.filter("service_id > 1"),
        daily_df.filter("service_id = 0").withColumn(
            "service_id", lit(None).cast("long")
        ),
        daily_df.filter("service_id = 1").withColumn("site_key", lit(99)),
        daily_df.filter("service_id = 2"),
        daily_df.filter("service_id = 3").withColumn("service_count", lit(2)),
    ]
    new.table(DAILY).replace(union_all(modified_dfs), new.stamp(DAILY))
    new.reopen(DAILY)
    with disable_broadcast_joins(spark), stage_metric(
        spark, "shuffleWriteRecords"
    ) as shuffle_counts:
        assert sort_rows(compare_warehouses(old, new)) == [
            (DAILY, "0", "removed", 1, 0, []),
            (DAILY, "1", "changed", 1, 1, ["site_key"]),
            (DAILY, "2", "changed", 1, 2, []),
            (DAILY, "3", "changed", 1, 2, ["service_count"]),
            (DAILY, None, "added", 0, 1, []),
        ]
    assert sum(shuffle_counts) // (2 * NUM_SERVICES) == len((SNAPSHOT, HOURLY, DAILY))


def test_detects_same_surrogate_key_with_different_natural_key(old, load):
    diff_df = compare_warehouses(old, load(courier_id=2)).filter(
        "change_type = 'changed'"
    )
    assert sort_rows(diff_df.groupBy("table_name", "changed_columns").count()) == [
        (name, ["courier_key"], NUM_SERVICES) for name in (DAILY, HOURLY, SNAPSHOT)
    ]
