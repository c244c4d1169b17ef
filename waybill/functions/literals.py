"""Column expressions for large literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence[int | float | str], element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding ``lit``'s per-element JVM calls."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
