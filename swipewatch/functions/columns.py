"""Small general-purpose column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Compute exact integer floor division; ``/`` would cast to double."""
    dividend = as_column(value)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, infinite or NaN (which Spark sorts above infinity)."""
    return is_true(F.abs(value) < float("inf"))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of true conditions with commas, in order; empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def prevent_inlining(expr: Column) -> Column:
    """Prevent an expensive expression from being inlined into every filter and column using it.

    The optimizer inlines plain projections but not generators, so this uses a one-row generator.
    """
    return F.explode(F.array(expr))
