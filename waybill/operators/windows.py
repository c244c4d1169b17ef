"""Running aggregates over groups that are too large for one task.

A window partitioned by service or courier sorts a skewed group in a single task. Instead, each
group is split into blocks, usually by time, that are processed in parallel. Each block gets the
aggregate of the preceding or following blocks from a carry row, computed from per-block summaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnull, lit, struct

_BEFORE, _OWN, _AFTER = -1, 0, 1


class RunningAggregate(NamedTuple):
    """An associative aggregate of ``value`` over the rows preceding or following the current row."""

    fold: Callable[[str], Column]
    value: Column
    side: int

    def over(self, name: str, by: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate of column ``name`` as a window expression."""
        return self.fold(name).over(_one_sided_window(by, order, self.side))


def _one_sided_window(by: Sequence[str], order: Sequence[str], side: int) -> WindowSpec:
    # Spark evaluates an unbounded following frame in quadratic time, so reverse the sort instead.
    sort_direction = asc if side == _BEFORE else desc
    window = Window.partitionBy(*by).orderBy(*map(sort_direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over all preceding rows, which is null for a group's first row."""
    return RunningAggregate(F.sum, value.cast("long"), _BEFORE)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows: the previous non-null value, if values are ascending."""
    return RunningAggregate(F.max, value, _BEFORE)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows: the next non-null value, if values are ascending."""
    return RunningAggregate(F.min, value, _AFTER)


def with_running_aggregates(
    df: DataFrame,
    *,
    by: Sequence[str],
    order: str,
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each ``by`` group, in ascending ``order`` with nulls first.

    ``block`` must be non-decreasing in ``order``. Callers aggregate to one row per group and
    ``order`` value first, so the width of a block bounds the rows that one task has to sort.
    ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    blocked_df = df.withColumns(
        {
            "_block": block,
            **{name: aggregate.value for name, aggregate in aggregates.items()},
        }
    )
    block_summaries_df = blocked_df.groupBy(*by, "_block").agg(
        *(aggregate.fold(name).alias(name) for name, aggregate in aggregates.items())
    )
    combined_df = blocked_df.withColumn("_side", lit(_OWN))
    for side in sorted({aggregate.side for aggregate in aggregates.values()}):
        names = [
            name for name, aggregate in aggregates.items() if aggregate.side == side
        ]
        carry_df = block_summaries_df.select(
            *by,
            "_block",
            lit(side).alias("_side"),
            *(
                aggregates[name].over(name, by, ["_block"]).alias(name)
                for name in names
            ),
        ).dropna(how="all", subset=names)
        combined_df = combined_df.unionByName(carry_df, allowMissingColumns=True)

    window_exprs = {
        name: aggregate.over(name, [*by, "_block"], ["_side", order])
        for name, aggregate in aggregates.items()
    }
    return (
        combined_df.withColumns(window_exprs)
        .filter(col("_side") == _OWN)
        .drop("_block", "_side")
    )


def join_as_of(
    df: DataFrame, states_df: DataFrame, *, by: Sequence[str], time: str, block: Column
) -> DataFrame:
    """Join each row to its group's latest state at or before its ``time``.

    Both sides have the columns ``by`` and ``time``. A state with a null time is the initial state,
    and unmatched rows get nulls. The sides are unioned into one timeline rather than joined; as
    in :func:`with_running_aggregates`, each should have one row per group and time.
    """
    state_cols = [name for name in states_df.columns if name not in (*by, time)]
    timeline_df = df.unionByName(
        states_df.select(*by, time, struct(time, *state_cols).alias("_state")),
        allowMissingColumns=True,
    ).withColumn("_place", struct(time, isnull("_state")))
    filled_df = with_running_aggregates(
        timeline_df,
        by=by,
        order="_place",
        block=block,
        _latest=max_before(col("_state")),
    )
    return filled_df.filter(isnull("_state")).select(
        *df.columns, *(f"_latest.{name}" for name in state_cols)
    )
