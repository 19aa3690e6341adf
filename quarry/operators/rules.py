"""Ordered validation rules: the first failing rule names the reject reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Reason of the first rule whose ``ok`` column is not true; NULL if all pass.

    ``rules`` is a sequence of ``(reason, ok)`` pairs checked in order. A NULL
    ``ok`` counts as a failure.
    """
    expr = None
    for reason, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr
