"""Tests for stored tables and partitioned directories, including partial write failures."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from tests.support import get_file_mtimes, make_df, sort_rows, collect_tuples
from waybill.sources.partitioned import sync_partitions
from waybill.sources.tables import MissingTableError, StoredTable

SCHEMA = "k bigint, v string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def make_failing_df(spark):
    return spark.range(0, 4, numPartitions=4).selectExpr(
        "id AS k", "if(id < 3, 'new', raise_error('planned failure')) AS v"
    )


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_append_creates_table_and_preserves_existing_files(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a"), (1, "a")]))
    initial_mtimes = get_file_mtimes(table.folder)
    table.append(make_df(spark, "extra int, k int", [(0, 2)]))
    table.append(make_df(spark, SCHEMA, []))
    assert sort_rows(table.read()) == [(1, "a"), (1, "a"), (2, None)]
    assert initial_mtimes.items() <= get_file_mtimes(table.folder).items()


def test_appends_are_compacted_without_rewriting_older_rows(spark, table, monkeypatch):
    monkeypatch.setattr("waybill.sources.tables.MAX_ADDITIONS", 2)
    for load_id in range(6):
        table.append(make_df(spark, SCHEMA, [(load_id, "")]), {"load": load_id})
    assert sort_rows(table.read()) == [(load_id, "") for load_id in range(6)]
    keys_per_dir = [
        sorted(row.k for row in spark.read.parquet(path).collect())
        for path in table.folders()
    ]
    assert (
        keys_per_dir == [[0], [1, 2], [3, 4], [5]]
        and not Path(table.folder, "green").exists()
    )


def test_compaction_preserves_upsert_order(spark, table, monkeypatch):
    monkeypatch.setattr("waybill.sources.tables.MAX_ADDITIONS", 2)
    table.replace(spark.range(5000).selectExpr("id AS k", "md5(string(id)) AS v"))
    for changes in ([(1, "a"), (2, "a")], [(1, "b"), (2, None)], [(3, "c")]):
        table.upsert(make_df(spark, SCHEMA, changes), ["k"], delete_if=isnull("v"))
    assert sort_rows(table.read().filter("k IN (1, 2, 3)")) == [(1, "b"), (3, "c")]
    with pytest.raises(ValueError, match="compact it first"):
        table.folders()


def test_reload_preserves_schema_and_replace_overwrites_it(spark, table):
    table.declare(StructType.fromDDL(SCHEMA))
    table.reload(make_df(spark, "extra int, k int", [(0, 2)]))
    table.declare(StructType.fromDDL("other date"))
    assert collect_tuples(table.read()) == [(2, None)]

    table.reload(make_df(spark, "k int", []))
    assert (table.read().dtypes, collect_tuples(table.read())) == (
        [("k", "bigint"), ("v", "string")],
        [],
    )

    table.replace(make_df(spark, "other int", [(5,)]))
    assert (table.read().columns, collect_tuples(table.read())) == (["other"], [(5,)])


def test_upserts_update_insert_and_delete_across_compactions(spark, table):
    expected = {}
    for step in range(7):
        changes = {step: "new", step - 1: f"updated {step}", step - 3: None}
        table.upsert(
            make_df(spark, SCHEMA, changes.items()), ["k"], {"step": step}, isnull("v")
        )
        expected = {k: v for k, v in {**expected, **changes}.items() if v}
        assert sort_rows(table.read()) == sorted(expected.items())
    assert table.notes() == {"step": 6}
    assert len(list(Path(table.folder).glob("*/_added/*"))) < 6
    with pytest.raises(ValueError, match="kept by key"):
        table.append(make_df(spark, SCHEMA, []))


@pytest.mark.parametrize("write", ["replace", "reload", "append", "upsert"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    def run_write(df):
        kwargs = {"key": ["k"]} if write == "upsert" else {}
        getattr(table, write)(df, notes={"load": 2}, **kwargs)

    table.replace(make_df(spark, SCHEMA, [(1, "old")]), {"load": 1})
    with pytest.raises(PySparkException, match="planned failure"):
        run_write(make_failing_df(spark))
    assert (collect_tuples(table.read()), table.notes()) == ([(1, "old")], {"load": 1})

    run_write(make_df(spark, SCHEMA, [(1, "new")]))
    assert sort_rows(table.read()) == [(1, "new")] + [(1, "old")] * (write == "append")


def test_write_is_audited_before_publish(spark, table):
    def reject(staged_df):
        assert (collect_tuples(staged_df), table.exists()) == ([(1, "a")], False)
        raise ValueError("rejected")

    with pytest.raises(ValueError, match="rejected"):
        table.replace(make_df(spark, SCHEMA, [(1, "a")]), audit=reject)
    assert not table.exists()


def test_pinned_version_is_retained_across_replacements(spark, table):
    for load_id in (1, 2, 3):
        table.replace(
            make_df(spark, SCHEMA, [(load_id, "")]),
            {"load": load_id},
            sparing={"load": 1},
        )
    assert (collect_tuples(table.read({"load": 1})), collect_tuples(table.read())) == (
        [(1, "")],
        [(3, "")],
    )
    assert not table.exists({"load": 2})


def test_only_changed_partitions_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "store")
    schema = "v string, p int"
    sync_partitions(
        make_df(spark, schema, [(None, 1), ("b", 2), ("c", 3), ("e", 5)]), path, "p"
    )
    initial_mtimes = get_file_mtimes(f"{path}/p=1")

    new_rows = [(None, 1), ("B", 2), ("d", 4), ("e", 5), ("e", 5)]
    assert collect_tuples(
        sync_partitions(make_df(spark, schema, new_rows), path, "p")
    ) == [
        (1, 1, 1, False),
        (2, 1, 1, True),
        (3, 1, 0, True),
        (4, 0, 1, True),
        (5, 1, 2, True),
    ]
    assert sort_rows(spark.read.parquet(path)) == sort_rows(new_rows)
    assert get_file_mtimes(f"{path}/p=1") == initial_mtimes
