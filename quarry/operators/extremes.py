"""Group statistics whose extremes carry the row they came from.

A maximum with its row is the minimum of ``struct(-value, tie_breakers...)``;
a minimum is the minimum of ``struct(value, tie_breakers...)``. Both are
ordinary aggregates, so Spark computes them partially in every task before the
shuffle and a hot group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def arg_extreme(value: Column, details: Sequence[str], largest: bool) -> Column:
    """Aggregate giving ``struct(v, d1, d2, ...)`` of the extreme row.

    Ties on ``value`` go to the row with the smallest ``details`` tuple.
    """
    key = (F.lit(0).cast("bigint") - value) if largest else value
    picked = F.min(F.struct(key.alias("v"), *[F.col(d).alias(d) for d in details]))
    return picked


def extreme_value(picked: Column, largest: bool) -> Column:
    """The extreme value held in an :func:`arg_extreme` result."""
    v = picked.getField("v")
    return (F.lit(0).cast("bigint") - v) if largest else v
