"""Sparse wide-column cells and nested documents.

A cell table is long: ``(row_key, family, qualifier, value)``. Upserting keeps,
per cell, the value of the latest source line; nesting turns the cells of a
row key into one document with a string map for a sparse family and structs
for fixed families. Both are single aggregations; the cells of one row key are
few, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")


def unpivot_cells(df: DataFrame, row_key: str, cells: Sequence[tuple[str, str, Column]], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (family, qualifier, value) triple whose value is not NULL.

    ``cells`` lists ``(family, qualifier, value_column)``; a NULL value makes
    no cell, which is how sparse columns stay sparse.
    """
    structs = [
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), val.alias("value"))
        for fam, qual, val in cells
    ]
    present = F.filter(F.array(*structs), lambda s: s.getField("value").isNotNull())
    return df.select(*keep, F.col(row_key).alias("row_key"), F.inline(present))


def upsert_cells(cells: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per (row_key, family, qualifier), the value of the latest row in ``order``.

    A later row never removes a cell: a cell absent from it keeps the
    earlier value.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order], F.col("value").alias("value")))
    return cells.groupBy("row_key", "family", "qualifier").agg(latest.getField("value").alias("value"))


def nest_cells(
    cells: DataFrame,
    map_families: Sequence[str],
    struct_families: Mapping[str, Sequence[str]],
    id_col: str = "_id",
) -> DataFrame:
    """One document per row key.

    Each family in ``map_families`` becomes a string map whose keys are in
    byte order, NULL when the row has no cell of that family. Each family in
    ``struct_families`` becomes a struct of the listed qualifiers, a field NULL
    when its cell is absent and the struct NULL when the family has no cell.
    """
    aggs: list[Column] = []
    for fam in map_families:
        entry = F.when(F.col("family") == fam, F.struct(F.col("qualifier").alias("key"), F.col("value").alias("value")))
        aggs.append(F.array_sort(F.collect_list(entry)).alias(f"_{fam}"))
    for fam, quals in struct_families.items():
        in_fam = F.col("family") == fam
        aggs.append(F.count_if(in_fam).alias(f"_{fam}_n"))
        for q in quals:
            aggs.append(F.max(F.when(in_fam & (F.col("qualifier") == q), F.col("value"))).alias(f"_{fam}_{q}"))
    g = cells.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key").alias(id_col)]
    for fam in map_families:
        arr = F.col(f"_{fam}")
        out.append(F.when(F.size(arr) > 0, F.map_from_entries(arr)).alias(fam))
    for fam, quals in struct_families.items():
        st = F.struct(*[F.col(f"_{fam}_{q}").alias(q) for q in quals])
        out.append(F.when(F.col(f"_{fam}_n") > 0, st).alias(fam))
    return g.select(*out)
