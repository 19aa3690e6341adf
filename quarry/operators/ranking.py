"""Top-k rows overall and per group, with a 1-based rank column.

Overall top-k uses ``orderBy(...).limit(k)``, which Spark plans as a
per-task bounded heap followed by one merge of at most ``k`` rows per task.
The rank is added only after the limit, so no window ever sees the whole
input in one partition.

Per-group top-k uses ``row_number()`` filtered to ``<= k``; Spark inserts a
partial group limit before the shuffle, so every task sends at most ``k`` rows
per group and a group holding most of the data does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with ranks 1..k."""
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with ranks 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def full_row_order(df: DataFrame, leading: Sequence[Column], skip: Sequence[str] = ()) -> list[Column]:
    """``leading`` then every other column ascending with NULLs first.

    Used to make ties at a cut deterministic: identical rows are then
    interchangeable, and any two distinct rows have a fixed order.
    """
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in set(skip)]
    return list(leading) + rest
