"""Apply customer edits as upserts with stable keys (SCD Type 1) or as history (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct

from waybill.functions.clock import hour_start
from waybill.operators.windows import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from waybill.plans.maintenance.editing import TableEditor
from waybill.plans.warehouse.dimensions import build_customer_rows
from waybill.plans.warehouse.store import StoredWarehouse
from waybill.runtime import materialize, new_work_dir
from waybill.sources.operational import Source, Tables, open_source
from waybill.sources.tables import StoredTable

# A change to any of these attributes creates a new customer version.
TRACKED_COLUMNS = ("customer_name", "customer_type_id", "sector", "city_id")


def get_latest_edits(edits_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest edit per group by ``effective_at``, breaking ties by highest ``edit_id``."""
    payload = struct(
        *(column for column in edits_df.columns if column not in group_columns)
    )
    latest_edit = max_by(payload, struct("effective_at", "edit_id"))
    return (
        edits_df.groupBy(*group_columns)
        .agg(latest_edit.alias("edit"))
        .select(*group_columns, "edit.*")
    )


def build_customer_updates(edits_df: DataFrame, tables: Tables) -> DataFrame:
    """Build a dimension row for each edited customer from its latest edit."""
    latest_edits_df = get_latest_edits(edits_df, "customer_id")
    return build_customer_rows(
        materialize(latest_edits_df), tables["customer_types"], tables["cities"]
    )


def upsert_customers(
    warehouse: StoredWarehouse, source: Source, load_date: date
) -> DataFrame:
    """Upsert the source's ``customer_edits`` into the stored dimension, and return it.

    Existing customers keep their surrogate keys, so facts stay valid; new ones get the next keys in
    ID order. Only new and changed rows are written and stamped with ``load_date``, in one atomic
    commit.
    """
    editor = TableEditor(warehouse, "dim_customer")
    tables = open_source(warehouse.spark, source)
    updates_df = build_customer_updates(tables["customer_edits"], tables)
    editor.commit(editor.changes(updates_df), load_date)
    return warehouse["dim_customer"]


def build_customer_versions(customers_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tracked attributes.

    The initial version from ``customers_df`` has a null ``valid_from``, and the current version has
    a null ``valid_to``. An edit that changes no tracked attribute does not create a version.
    """
    valid_from = col("valid_from")
    window_args = {
        "by": ["customer_id"],
        "order": "valid_from",
        "block": hour_start(valid_from),
    }
    tracked_values = struct(*TRACKED_COLUMNS)
    edits_df = edits_df.select(
        "customer_id", "effective_at", "edit_id", *TRACKED_COLUMNS
    )
    states_df = customers_df.select("customer_id", *TRACKED_COLUMNS).unionByName(
        get_latest_edits(edits_df, "customer_id", "effective_at").select(
            "customer_id", *TRACKED_COLUMNS, col("effective_at").alias("valid_from")
        ),
        allowMissingColumns=True,
    )

    previous_state = max_before(struct("valid_from", tracked_values.alias("values")))
    versions_df = materialize(
        with_running_aggregates(states_df, **window_args, previous=previous_state)
        .filter(~tracked_values.eqNullSafe(col("previous.values")))
        .drop("previous")
    )
    return with_running_aggregates(
        versions_df,
        **window_args,
        earlier=sum_before(lit(1)),
        valid_to=min_after(valid_from),
    ).select(
        "customer_id",
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("version_number"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def dim_customer_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the result of :func:`build_customer_versions` to a table and return it."""
    tables = open_source(spark, source)
    history_table = StoredTable(
        spark, target or new_work_dir(spark, "customer-history")
    )
    history_table.replace(
        build_customer_versions(tables["customers"], tables["customer_edits"])
    )
    return history_table.read()
