import hashlib

import pytest

from quarry.llm import archives
from quarry.llm.archives import OPENING, PAYLOAD, page_archive_round_trip, page_records, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, header string"


def expected(pages, least=1000):
    """The record of each page, by a plain loop."""
    largest = {}
    for key, _, html, _ in pages:
        if key is not None:
            largest[html or ""] = max(key, largest.get(html or "", key))
    out = []
    for key, _, html, _ in pages:
        body = (html or "").encode()
        revisit = len(body) >= least and key is not None and key != largest[html or ""]
        out.append((key, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", largest[html or ""] if revisit else None))
    return sorted(out, key=repr)


# Payloads made up for the test: some hold whole records of their own.
INNER = f"{OPENING}WARC-Type: response\r\nWARC-Record-ID: <urn:x-page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (1, "http://a/", "x" * 1500, None),
    (2, "http://a/\r\nEvil: 1", "x" * 1500, "h"),
    (3, None, "x" * 1500, "h"),
    (4, "http://b/", None, "h"),
    (5, "http://b/", "", None),
    (6, "http://c/", "short", None),
    (7, "http://c/", "short", None),
    (8, "http://d/", INNER * 3, None),
    (9, "http://d/", f"é{OPENING}{OPENING}" + "y" * 3000 + OPENING, None),
    (10, "http://d/", "\r\n\r\n" + "z" * 999 + "\n", None),
    (None, None, "x" * 1500, None),
]


@pytest.mark.parametrize("block", ["128m", "700b"])
def test_round_trip_with_records_inside_payloads(spark, tmp_dir, block):
    write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(2), f"{tmp_dir}/a", "2024-01-01T00:00:00Z")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        found = page_records(read_archives(spark, f"{tmp_dir}/a", PAYLOAD)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert all(r.intact for r in found)
    assert sorted((tuple(r)[:5] for r in found), key=repr) == expected(PAGES)


def test_changed_splits_lose_no_record(spark, tmp_dir, monkeypatch):
    write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), f"{tmp_dir}/a", "2024-01-01T00:00:00Z")
    read, sizes = archives._pieces, iter(["128m", "700b"])

    def split_anew(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        pieces = read(*args)
        pieces.rdd.getNumPartitions()  # fixes the splits
        return pieces

    monkeypatch.setattr(archives, "_pieces", split_anew)
    try:
        with pytest.raises(Exception, match="split differently"):
            read_archives(spark, f"{tmp_dir}/a", PAYLOAD).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_content_is_returned_by_default(spark, tmp_dir):
    write_archives(spark.createDataFrame(PAGES[7:8], SCHEMA), f"{tmp_dir}/a", "2024-01-01T00:00:00Z")
    (record,) = read_archives(spark, f"{tmp_dir}/a").collect()
    assert record.offset == 0 and bytes(record.content).endswith(INNER.encode() * 3)


def test_stored_pages(spark, tmp_dir):
    pages = spark.createDataFrame(PAGES[:3], SCHEMA)
    pages.write.parquet(f"{tmp_dir}/pages.parquet")
    rows = page_archive_round_trip(spark, tmp_dir).orderBy("page_id").collect()
    assert [r.refers_to for r in rows] == [3, 3, None]


def test_no_pages(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/pages.parquet")
    assert page_archive_round_trip(spark, tmp_dir).count() == 0
