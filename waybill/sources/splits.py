"""Build predicates that balance a parallel database read across connections.

Spark splits a partition column into equal-width ranges between its bounds. An outlier date, an ID
gap or a hot value can then skew nearly all rows onto one connection. This module pushes per-range
row counts down to the database and splits oversized ranges again. Only the counts are fetched, a
few per connection.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

# Target number of ranges per connection, so that differences in range size average out.
RANGES_PER_CONNECTION = 2
# Split a range this many times finer than a uniform distribution would require.
OVERSPLIT_FACTOR = 4
# Maximum counting passes per column, after which its ranges are accepted as they are.
MAX_PASSES = 6

SplitValue = int | float | Decimal | date
QueryRunner = Callable[[str], Sequence[tuple]]


class _Range(NamedTuple):
    low: SplitValue
    high: SplitValue
    rows: int


def build_balanced_predicates(
    run_query: QueryRunner, table: str, columns: Sequence[str], num_connections: int
) -> list[str]:
    """Return at most ``num_connections`` SQL predicates, such that each row matches exactly one.

    ``run_query`` executes a query and returns its rows. ``columns`` must be numeric or date
    columns. The first defines the ranges; a skewed value (including null) is split on the next
    column, and so on. The predicates are exhaustive, so they also cover rows that were not counted.
    """
    ((total_rows,),) = run_query(f'SELECT COUNT(*) AS "n" FROM {table}')
    if not total_rows or num_connections < 2:
        return ["1 = 1"]
    max_rows = math.ceil(total_rows / (RANGES_PER_CONNECTION * num_connections))
    partitions = [[] for _ in range(num_connections)]
    row_offset = 0
    for conditions, row_count in _split_scope(run_query, table, [], columns, max_rows):
        partition_index = (
            (2 * row_offset + row_count) * num_connections // (2 * int(total_rows))
        )
        partitions[min(partition_index, num_connections - 1)].append(
            f"({' AND '.join(conditions)})"
        )
        row_offset += row_count
    return [" OR ".join(predicates) for predicates in partitions if predicates]


def _split_scope(
    run_query: QueryRunner,
    table: str,
    scope: list[str],
    columns: Sequence[str],
    max_rows: int,
) -> Iterator[tuple[list[str], int]]:
    """Split the rows matching all ``scope`` conditions, yielding ``(conditions, row_count)``."""
    column = f'"{columns[0]}"'
    remaining_columns = columns[1:]
    ranges, null_count = _count_ranges(run_query, table, scope, column, [])
    for _ in range(MAX_PASSES - 1):
        if not (
            new_points := {
                point for r in ranges for point in _compute_split_points(r, max_rows)
            }
        ):
            break
        split_points = sorted(new_points | {r.low for r in ranges[1:]})
        ranges, null_count = _count_ranges(
            run_query, table, scope, column, split_points
        )
        ranges = _merge_adjacent_ranges(ranges, max_rows)

    bounds = [_to_sql_literal(r.low) for r in ranges[1:]]
    lower = [f"{column} IS NOT NULL", *(f"{column} >= {bound}" for bound in bounds)]
    upper = [*([f"{column} < {bound}"] for bound in bounds), []]
    row_counts = [r.rows for r in ranges] or [0]
    range_splits = (
        ([low, *high], row_count)
        for low, high, row_count in zip(lower, upper, row_counts)
    )
    for conditions, row_count in [([f"{column} IS NULL"], null_count), *range_splits]:
        if row_count > max_rows and remaining_columns:
            yield from _split_scope(
                run_query, table, scope + conditions, remaining_columns, max_rows
            )
        else:
            yield scope + conditions, row_count


def _count_ranges(
    run_query: QueryRunner,
    table: str,
    scope: list[str],
    column: str,
    split_points: Sequence[SplitValue],
) -> tuple[list[_Range], int]:
    """Return the min, max and row count of each non-empty range, along with the null count."""
    when_clauses = "".join(
        f" WHEN {column} < {_to_sql_literal(point)} THEN {n}"
        for n, point in enumerate(split_points)
    )
    histogram = run_query(f"""
        SELECT "place", MIN("point") AS "low", MAX("point") AS "high", COUNT(*) AS "n"
        FROM (
            SELECT CASE WHEN {column} IS NULL THEN -1{when_clauses} ELSE {len(split_points)} END AS "place",
                   {column} AS "point"
            FROM {table} WHERE {" AND ".join(scope) or "1 = 1"}
        ) placed
        GROUP BY "place"
    """)
    buckets = {
        index: _Range(low, high, int(row_count))
        for index, low, high, row_count in histogram
    }
    null_count = buckets.pop(-1).rows if -1 in buckets else 0
    return [buckets[index] for index in sorted(buckets)], null_count


def _compute_split_points(value_range: _Range, max_rows: int) -> set[SplitValue]:
    """Return a range's split points; empty if it fits in ``max_rows`` or has a single value."""
    if value_range.rows <= max_rows:
        return set()
    span = value_range.high - value_range.low
    num_splits = math.ceil(OVERSPLIT_FACTOR * value_range.rows / max_rows)
    offsets = (
        span * n // num_splits if isinstance(span, int) else span * n / num_splits
        for n in range(num_splits)
    )
    return {value_range.high, *(value_range.low + offset for offset in offsets)} - {
        value_range.low
    }


def _merge_adjacent_ranges(ranges: Iterable[_Range], max_rows: int) -> list[_Range]:
    """Merge adjacent ranges while their combined row count stays within ``max_rows``."""
    merged: list[_Range] = []
    for current in ranges:
        if merged and merged[-1].rows + current.rows <= max_rows:
            merged[-1] = _Range(
                merged[-1].low, current.high, merged[-1].rows + current.rows
            )
        else:
            merged.append(current)
    return merged


def _to_sql_literal(value: SplitValue) -> str:
    if isinstance(value, date):
        return f"'{value}'"
    if isinstance(value, (int, float, Decimal)):
        return str(value)
    raise TypeError(
        f"A read can be split by numbers and dates, not by {type(value).__name__}"
    )
