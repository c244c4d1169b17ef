"""Column expression helpers shared by operators built on the DataFrame API."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, lit, struct, transform


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside an array function Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    """Flatten ``row`` and append the other columns, which replace fields of the same name."""
    added_cols = [name for name in df.columns if name != "row"]
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *added_cols)
