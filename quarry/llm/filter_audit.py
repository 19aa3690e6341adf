"""How quality filters interact: what each removes in every order in which they can be applied.

A filter's cost depends on those before it: what it would remove may be gone
already. The documents are first counted by the set of filters they fail (a
bit mask). A recursive query then lengthens every beginning of an order by
each filter not used yet; a mask and the bits applied so far tell at each step
what happens to the documents behind that mask. So the work on the orders
depends on the number of filters alone, not on that of the documents.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quarry.plans import table_path

#: Reads the table ``cells`` (part, mask, documents, good, toxic); ``letters`` names the filters.
FILTER_ORDERS_SQL = """
WITH RECURSIVE filters AS (
  SELECT col AS letter, 1 << pos AS bit FROM posexplode(split({letters}, ''))
), steps (filters, applied, step, letter, mask, removed, redundant, alone) AS (
  SELECT '', 0, 0, '', CAST(id AS INT), false, false, false FROM range(0, {masks}, 1, 1)
  UNION ALL
  SELECT /*+ BROADCAST(f) */ concat(filters, f.letter), applied | bit, step + 1, f.letter, mask,
         mask & bit <> 0 AND mask & applied = 0,
         mask & bit <> 0 AND mask & applied <> 0,
         mask = bit
  FROM steps JOIN filters f ON applied & bit = 0
), measured AS (
  SELECT part, filters, step, letter,
         sum(IF(mask & applied = 0, documents, 0)) AS kept,
         sum(IF(removed, documents, 0)) AS removed,
         sum(IF(redundant, documents, 0)) AS redundant,
         sum(IF(alone, documents, 0)) AS unique_fails,
         sum(IF(removed, good, 0)) AS good_lost,
         sum(IF(removed, toxic, 0)) AS toxic_lost
  FROM steps JOIN {cells} USING (mask)
  WHERE step > 0
  GROUP BY part, filters, step, letter
), orders AS (
  SELECT DISTINCT filters AS filter_order, length, substr(filters, 1, length) AS filters
  FROM steps LATERAL VIEW explode(sequence(1, {count})) AS length
  WHERE step = {count}
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM measured JOIN orders USING (filters)
"""


def filter_orders(cells: DataFrame, letters: str) -> DataFrame:
    """What each filter removes at each step of every order of the filters.

    ``cells`` counts documents by ``part`` and by ``mask``, in which bit i is
    set for documents that fail filter ``letters[i]``; ``good`` and ``toxic``
    are the numbers of documents with such a label among them. A part appears
    with all orders once it has any document; no cells give no rows.
    """
    return cells.sparkSession.sql(FILTER_ORDERS_SQL, letters=letters, cells=cells, masks=1 << len(letters), count=len(letters))


CAPITALS = string.ascii_uppercase.encode()
NOT_CAPITALS = bytes(set(range(256)) - set(CAPITALS))
MARKS = re.compile(rb"[#$%&*|]")


def failed_filters(text: str) -> int:
    """The filters that a text fails, as bits: bit 0 for A, bit 1 for B and so on.

    A: fewer than 100 words. B: fewer than 80 percent of the words are
    distinct. C: more than 10 percent of the characters are capitals A to Z.
    D: a character that hints at code or tables.
    """
    data = text.encode()
    words = data.split()
    failures = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(data.translate(None, NOT_CAPITALS)) > 10 * len(text),
        MARKS.search(data) is not None,
    )
    return sum(failed << i for i, failed in enumerate(failures))


@F.arrow_udf(IntegerType())
def text_mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``failed_filters`` of each text; a null text counts as an empty one."""
    for batch in batches:
        yield pa.array((failed_filters(text.as_py() or "") for text in batch), pa.int32())


def failure_cells(docs: DataFrame, labels: DataFrame, mask: Column, copy_bit: int) -> DataFrame:
    """``docs`` (doc_id, lang, text) counted by language and by the filters they fail.

    ``mask`` holds a bit for each filter that a text fails; ``copy_bit`` is
    added for copies. A copy has the same text as a document with a smaller
    doc_id; of rows that repeat both, one counts as the original. A null text
    or language counts as an empty one. A document with no labels, or null
    ones, is neither good nor toxic; of several labels the highest counts.

    Copies are counted together before they are compared, so a text with very
    many copies takes no more room than others.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest.alias("digest"), mask.alias("mask"))
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("int").alias("toxic"),
    )
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = rows.groupBy("digest", "mask", "part", "good", "toxic").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
    # of each text, one row is the original; the rest also fail the last filter
    originals = (F.row_number().over(Window.partitionBy("digest").orderBy("first")) == 1).cast("long")
    alike = alike.withColumn("originals", originals).withColumn("copies", F.col("documents") - F.col("originals"))
    cells = F.array(
        F.struct("mask", F.col("originals").alias("documents")),
        F.struct((F.col("mask") + copy_bit).alias("mask"), F.col("copies").alias("documents")),
    )
    return (
        alike.select("part", "good", "toxic", F.explode(cells).alias("cell"))
        .groupBy("part", "cell.mask")
        .agg(
            F.sum("cell.documents").alias("documents"),
            F.sum(F.col("cell.documents") * F.col("good")).alias("good"),
            F.sum(F.col("cell.documents") * F.col("toxic")).alias("toxic"),
        )
    )


def document_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters A to E over all documents, language by language, in all 120 orders."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return filter_orders(failure_cells(docs, labels, text_mask("text"), copy_bit=1 << 4), "ABCDE")
