"""Helpers missing from Spark's array functions: let bindings and prefix scans."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once; Spark repeats subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the prefix scan (by default, cumulative sum) of an integer array, starting from 0.

    Appending to an array copies it, so totals are built in blocks to stay fast on long arrays.
    """

    def append_total(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan_blocks(array: Column) -> Column:
        def append_block(blocks: Column, block_start: Column) -> Column:
            carry = F.array(F.element_at(F.element_at(blocks, -1), -1))
            totals = F.aggregate(
                F.slice(array, block_start, _BLOCK_SIZE), carry, append_total
            )
            return F.concat(blocks, F.array(F.slice(totals, 2, _BLOCK_SIZE)))

        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        initial = F.array(F.array(F.lit(0))).cast("array<array<int>>")
        return F.slice(
            F.flatten(F.aggregate(block_starts, initial, append_block)),
            2,
            F.size(array),
        )

    return let(values, scan_blocks)
