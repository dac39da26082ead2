"""Money arithmetic.

Amounts arrive as doubles. Each is rounded to cents once and then summed as a decimal, so totals
do not depend on the aggregation order across the cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName, as_column


def cents(amount: ColumnOrName) -> Column:
    """The amount to two places, halves away from zero; null if NaN or beyond decimal(18,2)."""
    return as_column(amount).try_cast("decimal(18,2)")


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast the amount to decimal(38,2), the type used for all totals, treating null as 0."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(38,2)")


def total(amount: ColumnOrName) -> Column:
    """Sum amounts rounded to cents, skipping nulls and failed casts; return 0 if empty."""
    return amount_or_zero(F.sum(cents(amount).cast("decimal(28,2)")))


def sum_subtotals(subtotal: ColumnOrName) -> Column:
    """Sum decimal subtotals; return 0 if empty."""
    return amount_or_zero(F.sum(subtotal))
