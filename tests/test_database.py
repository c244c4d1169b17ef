"""Test JDBC reads and writes against an embedded Derby database."""

import json
import uuid
from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.types import StructType

from tests.datasets import log_rows
from tests.support import (
    assert_same_table,
    make_df,
    sort_rows,
    largest_partition_share,
    collect_tuples,
)
from waybill.cli import main
from waybill.plans.exploration.listings import status_extract
from waybill.plans.lifecycle import service_milestones
from waybill.plans.warehouse.model import SNAPSHOT
from waybill.plans.warehouse.refresh import load_tables
from waybill.runtime import session_settings
from waybill.sources.database import Database
from waybill.sources.operational import MissingColumnsError, open_source


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    with session_settings(spark, {"spark.waybill.database.local.url": url}):
        yield Database.named(spark, "local")


def execute(spark, statement: str) -> None:
    url = spark.conf.get("spark.waybill.database.local.url")
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(statement)
    connection.close()


def test_unconfigured_database_error_includes_config_key(spark):
    with pytest.raises(LookupError, match="spark.waybill.database.absent.url"):
        Database.named(spark, "absent")


@pytest.mark.parametrize(
    "keys", [[], [None], [5, 5], [None, -(2**63), 0, 1, 2**63 - 1]]
)
def test_partitioned_read_does_not_drop_or_duplicate_rows(spark, database, keys):
    database.replace(make_df(spark, "k bigint", zip(keys)), "numbers")
    assert sort_rows(database.read_table("numbers", split_by="k")) == sort_rows(
        zip(keys)
    )


def test_partitioned_read_avoids_skew_from_outlier_and_null_dates(spark, database):
    rows = [
        (n, None if n % 3 == 0 else date(2024, 1 + n % 12, 1 + n % 28))
        for n in range(900)
    ]
    rows.append((900, date(1900, 1, 1)))
    database.append(make_df(spark, "k bigint, day date", rows), "taps")
    taps_df = database.read_table("taps", split_by=["day", "k"])
    assert sort_rows(taps_df) == rows
    assert (
        taps_df.rdd.getNumPartitions() == 8
        and largest_partition_share(taps_df) < 1.5 / 8
    )
    assert taps_df.filter("k < 10").count() == 10


def test_time_columns_are_read_as_strings(spark, database):
    execute(spark, "CREATE TABLE taps (tapped TIME)")
    execute(spark, "INSERT INTO taps VALUES ('00:00:00'), ('23:59:59'), (NULL)")
    taps_df = database.read_table("taps", StructType.fromDDL("tapped string"))
    assert sort_rows(taps_df) == [("00:00:00",), ("23:59:59",), (None,)]


def test_read_fails_when_schema_column_is_missing(spark, database):
    database.append(make_df(spark, "k bigint", []), "numbers")
    with pytest.raises(AnalysisException, match="absent"):
        database.read_table("numbers", StructType.fromDDL("k bigint, absent int"))


def test_database_source_may_omit_only_optional_columns(spark, database, awkward):
    tables = open_source(spark, awkward)
    database.append(tables["services"].drop("site_id"), "services")
    database.append(tables["statuses"].select("status_id"), "statuses")
    source = open_source(spark, "database:local")
    assert_same_table(source["services"], tables["services"].drop("site_id").toArrow())
    with pytest.raises(
        MissingColumnsError, match="statuses.description, statuses.status_name"
    ):
        load_tables(spark, source, ["dim_status"])


def test_reload_preserves_table_definition_and_recovers_on_retry(spark, database):
    execute(spark, "CREATE TABLE facts (k BIGINT CHECK (k > 0), note INT)")
    database.reload(make_df(spark, "k bigint", [(1,)]), "facts")

    with pytest.raises(PySparkException, match="planned failure"):
        database.reload(
            spark.sql("SELECT raise_error('planned failure') AS k"), "facts"
        )
    assert collect_tuples(database.read_table("facts")) == [(1, None)]

    with pytest.raises(Exception, match="check constraint"):
        database.reload(make_df(spark, "k bigint", [(2,), (-1,)]), "facts")
    database.reload(make_df(spark, "extra int, k bigint", [(0, 2**53 + 1)]), "facts")
    assert collect_tuples(database.read_table("facts")) == [(2**53 + 1, None)]


def test_publish_conforms_to_existing_schema(spark, database, make_source, tmp_path):
    source = make_source(
        services=[(7,)], status_log=log_rows(7, "1@08:00:00, 2@08:10:05")
    )
    warehouse = load_tables(spark, source, [SNAPSHOT])
    execute(
        spark, "CREATE TABLE trips (trip BIGINT, begun DATE, clock TIME, waited CLOB)"
    )
    renames = {
        SNAPSHOT: "trips",
        "service_id": "unused",
        f"{SNAPSHOT}.service_id": "trip",
        "started_date": "begun",
        "started_time": "clock",
        "assignment_text": "waited",
    }
    (tmp_path / "names.json").write_text(json.dumps(renames))
    main(
        f"publish --warehouse {warehouse.folder} --database local --tables {SNAPSHOT} "
        f"--text-layout --renames {tmp_path}/names.json".split()
    )
    assert collect_tuples(database.read_table("trips")) == [
        (7, date(2024, 3, 4), "08:00:00", "00:10:05")
    ]
