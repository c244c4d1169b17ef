"""Tests for the partition predicates used in parallel reads, evaluated with DuckDB."""

from datetime import date, timedelta

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.datasets import make_arrow_table
from waybill.sources.splits import build_balanced_predicates

SCHEMA = "id bigint, day date"
DAYS = [date(2023, 1, 1) + timedelta(n % 730) for n in range(4000)]
DISTRIBUTIONS = {
    "even": list(enumerate(DAYS)),
    "far ends": [(-(2**63), date.min), *enumerate(DAYS), (2**63 - 1, date.max)],
    "gap": [(n if n % 10 else n + 2**40, day) for n, day in enumerate(DAYS)],
    "thinning out": [(n**5, day) for n, day in enumerate(DAYS)],
    "hot id": [(n if n % 3 else 7, day) for n, day in enumerate(DAYS)],
    "hot day": [(n, day if n % 3 else DAYS[9]) for n, day in enumerate(DAYS)],
    "nulls": [
        (n if n % 3 else None, None if n % 3 == 1 else day)
        for n, day in enumerate(DAYS)
    ],
}


def split(
    profiled_rows, columns, num_connections, read=None
) -> tuple[list[list[int]], list[int]]:
    """Return the row indices in each partition and the result size of each profiling query.

    Predicates are built from ``profiled_rows`` and applied to ``read`` (by default, the same rows).
    """
    results = []
    with duckdb.connect(config={"threads": "1"}) as conn:

        def run_query(query: str) -> list[tuple]:
            results.append(conn.sql(query).fetchall())
            return results[-1]

        indexed_rows = [
            (*row, n) for n, row in enumerate(profiled_rows if read is None else read)
        ]
        conn.register("counted", make_arrow_table(SCHEMA, profiled_rows))
        conn.register("numbered", make_arrow_table(f"{SCHEMA}, n bigint", indexed_rows))
        partitions = [
            [
                n
                for (n,) in conn.sql(
                    f"SELECT n FROM numbered WHERE {predicate}"
                ).fetchall()
            ]
            for predicate in build_balanced_predicates(
                run_query, "counted", columns, num_connections
            )
        ]
    return partitions, [len(result) for result in results]


@pytest.mark.parametrize("columns", [("id", "day"), ("day", "id")], ids="-".join)
@pytest.mark.parametrize("layout", DISTRIBUTIONS)
def test_predicates_produce_balanced_partitions(layout, columns):
    rows = DISTRIBUTIONS[layout]
    partitions, result_sizes = split(rows, columns, 8)
    assert sorted(sum(partitions, [])) == list(range(len(rows)))
    assert len(partitions) == 8 and max(map(len, partitions)) <= 1.5 * len(rows) / 8
    assert max(result_sizes) < 120


def test_uniform_values_are_split_in_one_pass():
    _, result_sizes = split(DISTRIBUTIONS["even"], ["id"], 8)
    assert len(result_sizes) == 3


ROWS_STRATEGY = st.lists(
    st.tuples(
        st.none() | st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1),
        st.none() | st.dates(),
    ),
    max_size=25,
)


@settings(max_examples=40, deadline=None, database=None)
@given(ROWS_STRATEGY, ROWS_STRATEGY, st.integers(1, 5))
def test_each_row_is_read_once_even_if_not_profiled(
    profiled_rows, new_rows, num_connections
):
    partitions, _ = split(
        profiled_rows, ["id", "day"], num_connections, read=profiled_rows + new_rows
    )
    assert len(partitions) <= num_connections
    assert sorted(sum(partitions, [])) == list(range(len(profiled_rows + new_rows)))
