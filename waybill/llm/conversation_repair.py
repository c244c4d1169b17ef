"""Repair conversations into an optional system message, then alternating user and assistant turns.

A message's *fault* is the first that applies: ``blank`` (whitespace only), ``duplicate`` (same role
and text as an earlier message) or ``truncated`` (no final ``.``, ``!`` or ``?``). Keeping a message
costs 0, changing its role or inserting an empty message costs 2, and deleting it costs 3. Blank and
duplicate messages must be deleted, and retaining a truncated one costs 1 extra. Roles are compared
by their first letter. :mod:`waybill.llm.edit_paths` finds the minimum-cost edits.

Conversations are processed in *segments* with a bounded number of messages, and nearly all fit in
one. Longer conversations are split, the boundary states are resolved from a small summary of each
segment, and the segments are then repaired in parallel. Message text never leaves the JVM.
"""

from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from waybill.llm import edit_paths
from waybill.llm.batches import configure_workers
from waybill.llm.edit_paths import DONE, OTHER, START, UNUSABLE, Edge
from waybill.llm.expressions import total
from waybill.operators.groups import with_group_stats
from waybill.operators.joins import join_lookup
from waybill.operators.numbering import number_rows
from waybill.operators.windows import sum_before, with_running_aggregates
from waybill.runtime import materialize

MESSAGES_PER_SEGMENT = 256
FAULTS = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITESPACE = " \t\n\x0b\x0c\r"
# The conversation id is wrapped in a non-null struct, which makes joins on it null-safe.
_SEGMENT_KEYS = ["conversation", "segment"]
_SORT_COLUMNS = ["turn", "role", "opening", "content"]
_PREFIX_LENGTH = 32
_LAYER_SCHEMA = "array<struct<source int, target int, cost bigint, digits string>>"
_PLAN_SCHEMA = (
    "struct<cost bigint, edits array<struct<initial string, message int, role string>>>"
)


def repair_conversations(
    messages: DataFrame, segment_messages: int = MESSAGES_PER_SEGMENT
) -> DataFrame:
    """Return repaired segments for :func:`get_repaired_messages` or :func:`build_repair_report`.

    ``messages`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Empty input produces empty output, and null ids form one conversation. Messages are ordered by
    turn (nulls first), with ties broken by role, text prefix and content hash. Null text is blank,
    a null role must be changed, and a repeated row is a duplicate. Text length is not limited.

    Each output row has ``conv_id``, a ``segment`` number that increases within the conversation,
    a ``whole`` flag for unsplit conversations, the ``repaired`` messages, and the columns described
    in :func:`build_repair_report`. The segment size does not affect the repair.
    """
    if segment_messages < 3:
        raise ValueError("A segment needs room for three messages")
    configure_workers(messages.sparkSession)
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    keyed_df = messages.select(
        struct("conv_id").alias("conversation"),
        "turn",
        role.alias("role"),
        left(text, lit(_PREFIX_LENGTH)).alias("opening"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("content"),
        text.alias("text"),
    )
    message_counts = keyed_df.groupBy("conversation").count()
    long_conversations = materialize(
        message_counts.where(col("count") > segment_messages)
    )
    (max_messages,) = long_conversations.agg(F.max("count")).first()
    if max_messages is None:
        return _repair_segments(_segment_short_conversations(keyed_df))

    short_df = join_lookup(keyed_df, long_conversations, "conversation").where(
        isnull("count")
    )
    split_segments = _segment_long_conversations(
        join_lookup(keyed_df, long_conversations, "conversation", "semi"),
        max_messages,
        segment_messages,
    )
    return _repair_segments(_segment_short_conversations(short_df)).unionByName(
        _repair_segments(split_segments)
    )


def get_repaired_messages(segments: DataFrame) -> DataFrame:
    """Return one row per repaired message: ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

    ``edit`` is K (kept), R (role changed) or I (inserted), and ``original_turn`` is the input turn.
    """
    repaired_df = segments.select("conv_id", "segment", "repaired")
    split_segments = with_running_aggregates(
        segments.where(~col("whole")).select(*repaired_df.columns),
        by=["conv_id"],
        order="segment",
        block=shiftright("segment", 8),
        earlier=sum_before(size("repaired")),
    )
    return (
        segments.where("whole")
        .select(*repaired_df.columns)
        .unionByName(split_segments, allowMissingColumns=True)
        .select("conv_id", "earlier", posexplode("repaired").alias("place", "message"))
        .select("conv_id", expr("ifnull(earlier, 0) + place AS turn"), "message.*")
    )


def build_repair_report(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate faults and edits per ``conv_id``, plus any ``extra_aggs`` over its segments.

    ``gaps`` counts skipped turn numbers (null on BIGINT overflow), each fault has a count column,
    and ``illegal`` counts invalid role transitions between adjacent messages. ``cost`` is the total
    edit cost and ``audit`` is the sequence of one-letter edit codes. Among repairs of equal cost,
    the one with the lexicographically smallest ``audit`` is chosen.
    """
    audits = sort_array(collect_list(struct("segment", "audit")))["audit"]
    return segments.groupBy("conv_id").agg(
        F.sum("gaps").try_cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost")),
        array_join(audits, "").alias("audit"),
        *extra_aggs,
    )


def _segment_short_conversations(messages: DataFrame) -> DataFrame:
    """Build one segment per short conversation, running from ``START`` to ``DONE``."""
    segments = _aggregate_segments(messages.withColumn("segment", lit(0).cast("long")))
    empty_context = {
        "seen": lit(None).cast("array<binary>"),
        "previous": get("messages", -1),
    }
    boundary_cols = {"source": lit(START), "target": lit(DONE), "whole": lit(True)}
    return _detect_faults(segments.withColumns(empty_context)).withColumns(
        boundary_cols
    )


def _segment_long_conversations(
    messages: DataFrame, max_messages: int, segment_size: int
) -> DataFrame:
    """Split long conversations into segments with the boundary states of the optimal repair."""
    materialized_df = materialize(messages.withColumn("has_turn", isnotnull("turn")))
    numbered_df = number_rows(
        materialized_df, ["conversation", "has_turn", *_SORT_COLUMNS], "number", start=0
    )
    segments = materialize(
        _aggregate_segments(
            numbered_df.withColumn("segment", expr(f"number DIV {segment_size}"))
        )
    )

    content_hash = explode(array_distinct("messages.content")).alias("content")
    segment_hashes = segments.select(*_SEGMENT_KEYS, content_hash)
    seen_hashes = (
        with_group_stats(
            segment_hashes, ["conversation", "content"], first=F.min("segment")
        )
        .where(col("segment") > col("first"))
        .groupBy(*_SEGMENT_KEYS)
        .agg(collect_list("content").alias("seen"))
    )
    previous_messages = segments.select(
        "conversation", col("segment") + 1, element_at("messages", -1)
    )
    metadata_df = segments.drop("texts").join(seen_hashes, _SEGMENT_KEYS, "left")
    metadata_df = materialize(
        _detect_faults(
            metadata_df.join(
                previous_messages.toDF(*_SEGMENT_KEYS, "previous"),
                _SEGMENT_KEYS,
                "left",
            )
        )
    )

    condense_udf = _make_arrow_udf(
        lambda kinds: edit_paths.condense_layers(
            edit_paths.build_message_layers(kinds)
        ),
        _LAYER_SCHEMA,
    )
    layers = metadata_df.select(*_SEGMENT_KEYS, condense_udf("kinds").alias("layer"))
    resolved_df = metadata_df.join(
        _resolve_boundary_states(
            layers, max_messages // segment_size + 2, segment_size
        ),
        _SEGMENT_KEYS,
    )
    return resolved_df.join(segments.drop("messages"), _SEGMENT_KEYS).withColumn(
        "whole", lit(False)
    )


def _resolve_boundary_states(
    layers: DataFrame, max_segments: int, group_size: int
) -> DataFrame:
    """Resolve each segment's ``source`` and ``target`` state from the ``layer`` column.

    A conversation has at most ``max_segments`` segments. If that exceeds ``group_size``, they are
    condensed in groups of that size, whose boundary states are resolved recursively first.
    """

    def parse_layers(raw_layers: list[list[dict]]) -> list[list[Edge]]:
        return [[Edge(**edge) for edge in layer] for layer in raw_layers]

    group_id = (
        lit(0) if max_segments <= group_size else expr(f"segment DIV {group_size}")
    )
    groups = (
        layers.groupBy("conversation", group_id.alias("group"))
        .agg(sort_array(collect_list(struct("segment", "layer"))).alias("parts"))
        .withColumnRenamed("group", "segment")
    )
    if max_segments <= group_size:
        groups = groups.withColumns({"source": lit(START), "target": lit(DONE)})
    else:
        groups = materialize(groups)
        condense_udf = _make_arrow_udf(
            lambda raw_layers: edit_paths.condense_layers(parse_layers(raw_layers)),
            _LAYER_SCHEMA,
        )
        group_layers = groups.select(
            *_SEGMENT_KEYS, condense_udf("parts.layer").alias("layer")
        )
        groups = groups.join(
            _resolve_boundary_states(
                group_layers, max_segments // group_size + 2, group_size
            ),
            _SEGMENT_KEYS,
        )

    shortest_path_udf = _make_arrow_udf(
        lambda raw_layers, *endpoints: list(
            edit_paths.trace_shortest_path(parse_layers(raw_layers), *endpoints)
        ),
        _LAYER_SCHEMA,
    )
    return (
        groups.withColumn("edge", shortest_path_udf("parts.layer", "source", "target"))
        .select("conversation", inline(arrays_zip("parts", "edge")))
        .select("conversation", "parts.segment", "edge.source", "edge.target")
    )


def _aggregate_segments(messages: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, with metadata in ``messages`` and text in ``texts``."""

    def extract_metadata(message: Column) -> Column:
        last_char = right(rtrim(message["text"], lit(_WHITESPACE)), lit(1))
        fields = (message[name].alias(name) for name in ("turn", "role", "content"))
        return struct(*fields, last_char.alias("ending"))

    sorted_messages = sort_array(collect_list(struct(*_SORT_COLUMNS, "text")))
    return (
        messages.groupBy(*_SEGMENT_KEYS)
        .agg(sorted_messages.alias("all"))
        .select(*_SEGMENT_KEYS, transform("all", extract_metadata), "all.text")
        .toDF(*_SEGMENT_KEYS, "messages", "texts")
    )


def _detect_faults(segments: DataFrame) -> DataFrame:
    """Add message faults and kinds, plus counts of faults, turn gaps and invalid role transitions.

    Requires ``seen`` (content hashes from earlier segments) and ``previous`` (the last message of
    the preceding segment).
    """

    def classify_fault(message: Column, index: Column) -> Column:
        is_repeated = array_position("messages.content", message["content"]) <= index
        return (
            when(message["ending"] == "", BLANK)
            .when(is_repeated | array_contains("seen", message["content"]), DUPLICATE)
            .when(~message["ending"].isin(*".!?"), TRUNCATED)
        )

    def get_role_initial(message: Column) -> Column:
        return substring(message["role"], 1, 1)

    def encode_kind(message: Column, fault: Column) -> Column:
        role_code = when(
            get_role_initial(message).isin(*"sua"), get_role_initial(message)
        ).otherwise(OTHER)
        return (
            when(isnull(fault), role_code)
            .when(fault == TRUNCATED, upper(role_code))
            .otherwise(UNUSABLE)
        )

    def sum_over_adjacent(
        metric: Callable[[Column, Column], Column], data_type: str
    ) -> Column:
        def evaluate_pair(message: Column, index: Column) -> Column:
            previous = coalesce(get("messages", index - 1), "previous")
            return greatest(metric(previous, message).cast(data_type), lit(0))

        return total(transform("messages", evaluate_pair), data_type)

    def count_skipped_turns(previous: Column, current: Column) -> Column:
        return current["turn"].cast("decimal(20)") - previous["turn"] - 1

    def is_invalid_transition(previous: Column, current: Column) -> Column:
        return ~concat(get_role_initial(previous), get_role_initial(current)).isin(
            *VALID_ROLE_TRANSITIONS
        )

    def count_faults(name: str) -> Column:
        return size(F.filter("faults", lambda fault: fault == name))

    return segments.withColumn(
        "faults", transform("messages", classify_fault)
    ).withColumns(
        {
            "kinds": array_join(zip_with("messages", "faults", encode_kind), ""),
            "gaps": sum_over_adjacent(count_skipped_turns, "decimal(38)"),
            "illegal": sum_over_adjacent(is_invalid_transition, "long"),
            **{name: count_faults(name) for name in FAULTS},
        }
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Plan and apply the minimum-cost edits from each segment's ``source`` to its ``target``."""

    def apply_edit(edit: Column) -> Column:
        original = get("messages", edit["message"])
        return struct(
            coalesce(edit["role"], original["role"]).alias("role"),
            coalesce(get("texts", edit["message"]), lit("")).alias("text"),
            edit["initial"].alias("edit"),
            original["turn"].alias("original_turn"),
        )

    plan = _make_arrow_udf(_plan_edits, _PLAN_SCHEMA)("kinds", "source", "target")
    non_delete_edits = F.filter("plan.edits", lambda edit: edit["initial"] != "D")
    return segments.withColumn("plan", plan).select(
        "conversation.conv_id",
        "segment",
        "whole",
        transform(non_delete_edits, apply_edit).alias("repaired"),
        "gaps",
        *FAULTS,
        "illegal",
        "plan.cost",
        array_join("plan.edits.initial", "").alias("audit"),
    )


@lru_cache(maxsize=4096)
def _plan_edits(
    kinds: str, source: int, target: int
) -> tuple[int, list[edit_paths.Edit]]:
    """Find the minimum-cost edits. Cached per worker, as most conversations fit a few patterns."""
    return edit_paths.find_min_cost_edits(kinds, source, target)


def _make_arrow_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a function of one segment's Python values as an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    # Mark as nondeterministic so Spark does not inline the call and its inputs into later filters.
    return arrow_udf(process_batch, spark_type).asNondeterministic()
