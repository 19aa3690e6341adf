"""Write web pages as WARC archives and read them back by verified record boundaries.

The archives are written by Spark's text writer and read by its text reader,
with the opening line of a record as separator, so they can lie in any store
that Spark reaches, and large files are read in blocks. A payload may contain
that opening line too. Therefore each place where it stands is only a
candidate: it names its successor by its declared length, and only candidates
that the chain from the file's start reaches are records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans import table_path
from quarry.session import scratch_path
from quarry.sources.tables import materialize

OPENING = "WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:x-page:"


def write_archives(pages: DataFrame, path: str, written_at: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", revisit_bytes: int = 1000) -> None:
    """Write one WARC record per page into new files under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id holds the payload and the others refer to it. A null
    payload is empty. A page without a URL is named by its id, and one without
    an id always holds its own payload. Control characters in a URL are left
    out, since they would break the header. Pages that repeat an id get a
    record each.
    """
    spark = pages.sparkSession
    rows = pages.select(
        pages[id_column].alias("id"),
        F.regexp_replace(pages[url_column], r"[\x00-\x20\x7F]", "").alias("url"),
        F.coalesce(pages[payload_column].cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    shared = rows.where(F.col("size") >= revisit_bytes).groupBy("digest", "size").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    # written first, so that Spark knows its size when it chooses the join that carries the payloads
    rows = rows.join(materialize(spark, shared, "shared-payloads"), ["digest", "size"], "left")
    revisit = F.col("id") < F.col("original")
    name = F.concat(F.lit(RECORD_NAME), F.coalesce(F.col("id").cast("string"), F.lit("none")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    kept = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    header = F.concat(
        F.lit(OPENING + "WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"),
        name,
        F.lit(f">\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "),
        F.when(F.length("url") > 0, F.col("url")).otherwise(name),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Refers-To: <{RECORD_NAME}"), F.col("original"), F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.octet_length(kept),
        F.lit("\r\n\r\n"),
    )
    # the text writer ends each row with the last newline of the record
    record = F.concat(header.cast("binary"), http.cast("binary"), kept, F.lit(b"\r\n\r"))
    rows.select(record.cast("string").alias("value")).write.mode("errorifexists").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at each opening line, with the order of the pieces in each block of a file."""
    return spark.read.option("lineSep", OPENING).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )


def _jump(following: np.ndarray) -> np.ndarray:
    """Pointer jumping: for each place, the last place of its chain. A place that ends a chain follows itself."""
    while True:
        further = following[following]
        if np.array_equal(further, following):
            return following
        following = further


def _links(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate of a block, the place of its successor there, or its own if it has none."""
    own = np.arange(len(offsets))
    at = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[at] == successors, at, own)


def _leave_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each candidate of one block leaves the block."""
    rows = rows.sort_values("offset", ignore_index=True)
    last = _jump(_links(rows["offset"].to_numpy(), rows["successor"].to_numpy()))
    return rows[["file", "offset"]].assign(leaves=rows["successor"].to_numpy()[last])


def _keep_reached(rows: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one block that its entry (the row marked so) reaches."""
    rows = rows.sort_values("offset", ignore_index=True)
    reached = rows["entry"].to_numpy(bool).copy()
    following = _links(rows["offset"].to_numpy(), rows["successor"].to_numpy())
    while True:  # each step doubles the length of the chain that is marked
        before = reached.sum()
        reached[following[reached]] = True
        if reached.sum() == before:
            return rows.loc[reached, ["file", "offset"]]
        following = following[following]


def verify_boundaries(candidates: DataFrame) -> DataFrame:
    """The (file, offset) of real records among ``candidates`` (file, block, offset, successor).

    Inside a block, tasks follow the successors by themselves. Blocks of one
    file are then joined by pointer jumping from the file's start, in a number
    of rounds that is the logarithm of the most blocks a file has.
    """
    spark = candidates.sparkSession
    leaves = materialize(spark, candidates.groupBy("file", "block").applyInPandas(_leave_block, "file string, offset long, leaves long"), "archive-leaves")
    # only the file's start and the places where some chain enters another block can be entries
    entrances = leaves.select("file", F.col("leaves").alias("offset")).distinct()
    jumps = leaves.join(entrances, ["file", "offset"], "left_semi").unionByName(leaves.where("offset = 0")).distinct()
    reached = leaves.where("offset = 0").select("file", "offset")
    most = candidates.groupBy("file").agg(F.countDistinct("block").alias("n")).agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(most)) + 1 if most > 1 else 0):
        reached = materialize(spark, reached.unionByName(reached.join(jumps, ["file", "offset"]).select("file", F.col("leaves").alias("offset"))).distinct(), "archive-entries")
        further = jumps.select("file", F.col("offset").alias("leaves"), F.col("leaves").alias("further"))
        jumps = materialize(spark, jumps.join(further, ["file", "leaves"], "left").select("file", "offset", F.coalesce("further", "leaves").alias("leaves")), "archive-jumps")
    marked = candidates.join(reached.withColumn("entry", F.lit(True)), ["file", "offset"], "left").fillna(False, ["entry"])
    return marked.groupBy("file", "block").applyInPandas(_keep_reached, "file string, offset long")


def read_archives(spark: SparkSession, path: str, measures: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Every record of the uncompressed WARC files under ``path``: file, offset, header and measures.

    ``measures`` are columns computed from a record's content (the bytes that
    its Content-Length counts) where the file is read, so that large contents
    need not travel between tasks; by default the content itself. A file that
    does not begin with a record gives none, and a chain ends at the first
    record whose successor is missing. Columns: file, offset, header (string)
    and one for each measure. Files are read a second time for records that
    hold opening lines; if the cluster's parallelism has changed and they are
    split differently, the read fails rather than lose records.
    """
    measures = measures or {"content": lambda content: content}
    header = F.substring_index("value", "\r\n\r\n", 1)
    length = F.regexp_extract("header", r"(?i)(?:^|\r\n)Content-Length:[ \t]*(\d+)", 1)

    def measured(value: Column, whole: Column) -> dict[str, Column]:
        content = F.substring(value.cast("binary"), F.col("head") + 1, F.col("length"))
        return {name: F.when(whole, measure(content)) for name, measure in measures.items()}

    def described(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("header", header).withColumns({"head": F.octet_length("header") + 4, "length": F.try_to_number(length, F.lit("9" * 18)).cast("long")})
        return rows.withColumn("bytes", F.octet_length("value"))

    pieces = described(_pieces(spark, path))
    whole = F.col("bytes") == F.col("head") + F.col("length") + 4
    pieces = pieces.withColumns(measured(F.col("value"), whole)).withColumn("whole", F.coalesce(whole, F.lit(False)))
    pieces = materialize(spark, pieces.withColumn("mark", F.xxhash64("value")).drop("value"), "archive-pieces")

    # pieces cover a file without gaps: their lengths give the offsets
    opening = len(OPENING)
    blocks = pieces.groupBy("file", "block").agg(F.sum(F.col("bytes") + opening).alias("all"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("start"))
    so_far = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("offset", F.coalesce(F.sum(F.col("bytes") + opening).over(so_far), F.lit(0))).join(blocks, ["file", "block"])
    placed = placed.withColumn("offset", F.col("offset") + F.col("start") - opening).drop("start").where("offset >= 0")
    placed = placed.withColumn("successor", F.col("offset") + opening + F.col("head") + F.col("length") + 4)
    candidates = placed.where("length is not null").select("file", "block", "offset", "successor")
    records = materialize(spark, verify_boundaries(candidates).withColumn("real", F.lit(True)), "archive-records")
    placed = placed.join(records, ["file", "offset"], "left")
    columns = ["file", "offset", "header", *measures]
    found = placed.where("real and whole").select(columns)

    # records with opening lines in their content lie in several pieces, which are read again and joined
    split = placed.where("real is null or not whole").select("file", "block", "row", "offset", "successor", "real", F.xxhash64("mark", "offset").alias("mark"))
    owner = Window.partitionBy("file").orderBy("offset")
    split = split.withColumn("owner", F.last(F.when(F.col("real"), F.struct("offset", "successor")), True).over(owner))
    split = materialize(spark, split.where("offset < owner.successor").select("file", "block", "row", "offset", "mark", F.col("owner.offset").alias("owner")), "archive-split")
    if split.isEmpty():
        return found
    again = _pieces(spark, path).join(split.drop("mark"), ["file", "block", "row"]).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts"), F.bit_xor(F.xxhash64(F.xxhash64("value"), "offset")).alias("found")
    )
    # a piece is known by its split, so other splits than at the first read would lose some
    joined = split.groupBy("file", "owner").agg(F.bit_xor("mark").alias("mark")).join(again, ["file", "owner"], "left")
    value = F.when(F.col("mark") == F.col("found"), F.array_join(F.transform("parts", lambda part: part["value"]), OPENING))
    value = F.coalesce(value, F.raise_error(F.lit("archives were split differently while they were read")).cast("string"))
    joined = described(joined.select("file", F.col("owner").alias("offset"), value.alias("value")))
    return found.unionByName(joined.withColumns(measured(F.col("value"), F.lit(True))).select(columns))


def page_records(archives: DataFrame) -> DataFrame:
    """Pages from records as ``write_archives`` writes them, read with the measures of ``PAYLOAD``.

    The digest of a response is that of the payload found; a revisit repeats
    length and digest of the payload it refers to. ``intact`` tells whether the
    digest is the declared one.
    """

    def field(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: *([^\r]*)", 1)

    def number(name: str) -> Column:
        return F.regexp_extract(field(name), rf"^<{RECORD_NAME}(-?\d+)>$", 1).try_cast("long")

    declared = F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "")
    response = F.regexp_extract("header", r"(?:^|\r\n)WARC-Type: *([^\r]*)", 1) == "response"
    digest = F.when(response, F.col("payload_sha1")).otherwise(declared)
    return archives.select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(response, F.col("payload_size")).otherwise(F.col("declared_size")).cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.when(response, "response").otherwise("revisit").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        (digest == declared).alias("intact"),
    )


def _http_body(content: Column) -> Column:
    start = F.octet_length(F.substring_index(content.cast("string"), "\r\n\r\n", 1)) + 5
    return F.substring(content, start, F.octet_length(content))


#: What ``page_records`` needs to know of a record's content.
PAYLOAD: dict[str, Callable[[Column], Column]] = {
    "payload_sha1": lambda content: F.sha1(_http_body(content)),
    "payload_size": lambda content: F.octet_length(_http_body(content)),
    "declared_size": lambda content: F.regexp_extract(F.substring_index(content.cast("string"), "\r\n\r\n", 1), r"\r\nContent-Length: *(\d+)", 1).try_cast("long"),
}


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and return one row per page record."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path, "2024-01-01T00:00:00Z")
    return page_records(read_archives(spark, path, PAYLOAD))
