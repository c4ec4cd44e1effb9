"""Small row-wise helpers shared by the other operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    posexplode,
    posexplode_outer,
    struct,
)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this can be pushed down."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Pushing a filter through a projection duplicates the expression for each reference. Producing
    the columns with a generator blocks that pushdown.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def explode_numbered(
    df: DataFrame, column: str, array_expr: Column | None = None, outer: bool = False
) -> DataFrame:
    """Explode ``column`` into one row per struct, with a one-based ``pos`` and the struct's fields.

    Pass ``array_expr`` to derive the array if the column is not already one. With ``outer``, an
    empty array produces a row of nulls.
    """
    other_columns = [name for name in df.columns if name != column]
    explode_fn = posexplode_outer if outer else posexplode
    exploded = df.select(
        *other_columns, explode_fn(column if array_expr is None else array_expr)
    )
    return exploded.select(*other_columns, (col("pos") + 1).alias("pos"), "col.*")
