"""Match crawled URLs against blocklists and allowlists as of their fetch time.

A list is a timestamped change log. Each change to a pattern is valid until it is superseded or
expires, and captures are matched to the validity intervals of their patterns with an as-of join.
Only built-in DataFrame functions are used.

A *pattern* is a host, which also matches its subdomains, and an optional path, which also matches
its subpaths: ``example.org`` or ``example.org/forum``. Patterns and URLs are canonicalized by
dropping the scheme, user info, port, query and fragment, and by normalizing case, percent-encoding
and dot segments. As in a browser, backslashes are treated as slashes, and tabs and line breaks are
removed. The Unicode and Punycode (``xn--``) forms of an internationalized host remain distinct, so
a list must include both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    date_trunc,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    translate,
    try_url_decode,
    when,
)

from waybill.llm.expressions import pack_row, unpack_row
from waybill.operators.joins import join_lookup
from waybill.operators.windows import join_as_of, min_after, with_running_aggregates
from waybill.runtime import materialize

# In ascending precedence, to break ties between changes with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
END_OF_TIME = "9999-01-01"

# The ideographic, full-width and half-width full stops, which separate host labels like a dot.
_UNICODE_DOTS = "。．｡"
_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL or pattern to ``host/segment/...``, or null if it has no host."""

    def decode_component(component: Column) -> Column:
        escaped = replace(component, lit("+"), lit("%2b"))
        return lower(coalesce(try_url_decode(escaped), component))

    cleaned_url = translate(lower(url), "\\\t\n\r", "/")
    # Keep percent-encoded slashes encoded so they cannot terminate the host early.
    encoded_host = replace(
        regexp_extract(cleaned_url, _URL_PATTERN, 1), lit("%2f"), lit("%252f")
    )
    host = btrim(
        translate(decode_component(encoded_host), _UNICODE_DOTS, "..."), lit(".")
    )
    path = decode_component(regexp_extract(cleaned_url, _URL_PATTERN, 2))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .when(segment.isin("", "."), acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(path, "/"), when(host != "", host), resolve_segment)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals with ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    ``entries`` has ``pattern``, ``action`` (one of ``ACTIONS``), ``effective_at`` and optionally
    ``expires_at``. Intervals are half-open, ``[valid_from, valid_to)``, and a null start or end is
    unbounded. Ties between simultaneous changes go to the strictest action, then the latest expiry.
    Entries with no host or an unknown action are ignored.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    expiry = expiry.cast(entries.schema["effective_at"].dataType)
    change = struct(
        array_position(lit(list(ACTIONS)), col("action")).alias("precedence"),
        isnull(expiry).alias("lasting"),
        expiry.alias("expires_at"),
        "action",
    )
    changes = materialize(
        entries.filter(col("action").isin(*ACTIONS))
        .select(
            canonicalize_url(col("pattern")).alias("pattern"),
            col("effective_at").alias("valid_from"),
            change.alias("change"),
        )
        .groupBy("pattern", "valid_from")
        .agg(F.max("change").alias("change"))
    )
    with_next_change = with_running_aggregates(
        changes.dropna(subset="pattern"),
        by=["pattern"],
        order="valid_from",
        block=date_trunc("hour", "valid_from"),
        replaced_at=min_after(col("valid_from")),
    )
    return with_next_change.filter(col("change.action") != "remove").select(
        "pattern",
        "change.action",
        "valid_from",
        least("replaced_at", "change.expires_at").alias("valid_to"),
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best-matching entry's ``pattern``, ``action`` and ``listed_at``.

    ``captures`` has ``url`` and ``fetched_at``, whose type must match the timestamps in ``entries``
    (see :func:`build_validity_intervals`). Among the entries active at fetch time, the best match
    has the longest host, then the longest path. All rows are returned, including duplicates. Rows
    with a null ``fetched_at`` are matched against open-ended entries. Rows with no match, a null
    URL or no host are not blocked and get null entry columns. Existing columns with the same names
    as the added ones are overwritten.

    A single host may account for a third of all captures. To handle this skew, lookups are
    deduplicated by pattern and time, and the as-of join is partitioned by pattern and hour.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_time = lit(END_OF_TIME).cast(captures.schema["fetched_at"].dataType)
    keyed_captures = captures.select(
        pack_row(),
        canonicalize_url(col("url")).alias("address"),
        coalesce("fetched_at", max_time).alias("time"),
    )
    capture_keys = ["address", "time"]
    pattern_keys = ["pattern", "time"]
    candidates = _with_candidate_patterns(
        keyed_captures.select(*capture_keys).distinct(), intervals
    )
    listed_patterns = materialize(intervals.select("pattern").distinct())
    matches = materialize(join_lookup(candidates, listed_patterns, "pattern", "semi"))

    active_entries = join_as_of(
        materialize(matches.select(*pattern_keys).distinct()),
        intervals.withColumn("time", col("valid_from")),
        by=["pattern"],
        time="time",
        block=date_trunc("hour", "time"),
    ).filter(isnotnull("action") & coalesce(col("time") < col("valid_to"), lit(True)))

    specificity = (length(substring_index("pattern", "/", 1)), length("pattern"))
    best_matches = (
        join_lookup(matches, materialize(active_entries), pattern_keys, "inner")
        .groupBy(*capture_keys)
        .agg(
            F.max(struct(*specificity, "pattern", "action", "valid_from")).alias(
                "entry"
            )
        )
    )
    flagged = join_lookup(keyed_captures, best_matches, capture_keys).select(
        "row",
        col("entry.action").eqNullSafe("block").alias("blocked"),
        "entry.pattern",
        "entry.action",
        col("entry.valid_from").alias("listed_at"),
    )
    return unpack_row(flagged)


def _with_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each address into one row per matching ``pattern``, up to the maximum listed depth."""
    parts = split("pattern", "/")
    depths = intervals.agg(
        F.max(size(split(parts[0], r"\."))), F.max(size(parts))
    ).first()
    max_labels, max_parts = (depth or 1 for depth in depths)

    def explode_depths(items: Column, max_depth: int) -> Column:
        return explode(sequence(lit(1), least(size(items), lit(max_depth))))

    host = substring_index("address", "/", 1)
    domain = call_function("substring_index", host, lit("."), -col("labels"))
    path = F.slice(split("address", "/"), 2, col("parts") - 1)
    return (
        captures.dropna(subset="address")
        .withColumn("labels", explode_depths(split(host, r"\."), max_labels))
        .withColumn("parts", explode_depths(split("address", "/"), max_parts))
        .select(*captures.columns, concat_ws("/", domain, path).alias("pattern"))
    )
