"""General column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_pushdown_barrier(expensive_expr: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown without changing its value.

    Catalyst pushes a filter below a plain projection by inlining the projected expression into every
    term of the predicate, which would parse a message once per field tested. Pushdown stops at a generator.
    """
    return F.explode(F.array(expensive_expr))


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of an array's maximum. Ties resolve to the lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
