import json

from quarry.plans import titles
from tests.helpers import line_table

GENRES = titles.GENRES


def title_line(tid="tt0000000001", title="A Film (1999)", rating="8.5", duration="3600", genres=(), flag="1", n=44):
    flags = ["0"] * 28
    for g in genres:
        flags[GENRES.index(g)] = flag
    fields = ["f.html", tid, title, "3", "http://x/" + tid, rating, "1000", duration, "1999", "movie",
              "1", "2", "3", "4", "5", str(len(genres))] + flags
    return ",".join(fields[:n])


def docs_of(spark, lines):
    return titles.documents_from_lines(titles.kept(line_table(spark, lines)))


def test_escaped_comma_and_quotes(spark):
    df = titles.scan(line_table(spark, [title_line(title='"Good\\, Bad"')]))
    assert df.collect()[0].title == "Good  Bad"


def test_rating_filter(spark):
    lines = [title_line(tid=f"tt{i}", rating=r) for i, r in enumerate(["", "8.0", "NaN", "8.1", "10.0", "7.9"])]
    got = sorted(r.imdbRating for r in titles.rating_filter(line_table(spark, lines)).collect())
    assert got == ["10.0", "8.1"]


def test_rejects_first_failed_check(spark):
    lines = [title_line(n=30), title_line(rating="abc"), title_line(genres=["Drama"], flag="x"), title_line(), ""]
    got = [r.reason for r in titles.rejects(line_table(spark, lines)).orderBy("line_no").collect()]
    assert got == ["field_count", "bad_rating", "bad_flag", "field_count"]


def test_cells_keep_empty_info_and_drop_zero_flags(spark):
    cells = titles.cells(titles.kept(line_table(spark, [title_line(duration="", genres=["Comedy"], flag="2")])))
    got = {(r.family, r.qualifier): r.value for r in cells.collect()}
    assert got[("info", "duration")] == ""
    assert got[("catalog", "Comedy")] == "2"
    assert len(got) == 9


def test_flag_two_is_stored_but_never_matched(spark):
    docs = docs_of(spark, [title_line(genres=["Comedy"], flag="2")])
    assert titles.filter_genre(docs, "Comedy").count() == 0
    assert titles.top_titles(docs).count() == 0


def test_upsert_merges_per_cell(spark):
    lines = [title_line(genres=["Drama"]), title_line(title="New Title", genres=["Comedy"])]
    doc = docs_of(spark, lines).collect()[0]
    assert doc.info.title == "New Title"
    assert dict(doc.catalog) == {"Comedy": "1", "Drama": "1"}
    merged = titles.documents_from_cells(titles.upsert(titles.cells(titles.kept(line_table(spark, lines))))).collect()[0]
    assert merged.info.title == "New Title" and dict(merged.catalog) == {"Comedy": "1", "Drama": "1"}


def test_no_genre_means_no_catalog(spark):
    docs = docs_of(spark, [title_line()])
    doc = docs.collect()[0]
    assert doc.catalog is None
    exported = json.loads(titles.json_export(docs).collect()[0].json)
    assert "catalog" not in exported and exported["info"]["title"] == "A Film (1999)"


def test_rating_order_text_and_numeric(spark):
    lines = [title_line(tid=f"tt{i}", rating=r, genres=["Drama"]) for i, r in enumerate(["10.0", "9.1", "8.4", "8.2"])]
    docs = docs_of(spark, lines)
    text = [r.imdbRating for r in titles.top_titles(docs).orderBy("rank").collect()]
    numeric = [r.imdbRating for r in titles.top_titles(docs, numeric=True).orderBy("rank").collect()]
    assert text == ["9.1", "8.4", "8.2"]
    assert numeric == ["10.0", "9.1", "8.4"]


def _canonical(df):
    return sorted(json.dumps(json.loads(r.json), sort_keys=True) for r in titles.json_export(df).collect())


def test_documents_from_lines_equal_cell_path(spark, sf01):
    direct = titles.cells_to_documents(spark, sf01)
    lines = spark.read.parquet(f"{sf01}/title_lines.parquet")
    via_cells = titles.documents_from_cells(titles.upsert(titles.cells(titles.kept(lines))))
    assert _canonical(direct) == _canonical(via_cells)


def test_document_job_reads_stored_cells(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/title_lines.parquet")
    titles.run_load_job(spark, lines, f"{tmp_dir}/cells")
    docs = titles.run_document_job(spark, f"{tmp_dir}/cells", f"{tmp_dir}/docs")
    assert _canonical(docs) == _canonical(titles.cells_to_documents(spark, sf001))


def test_document_job_stops_before_target_when_source_missing(spark, tmp_dir):
    import os

    import pytest

    with pytest.raises(Exception):
        titles.run_document_job(spark, f"{tmp_dir}/missing", f"{tmp_dir}/docs")
    assert not os.path.exists(f"{tmp_dir}/docs")


def test_genre_counts_and_top_titles_brute_force(spark, sf01):
    docs = [(r._id, dict(r.catalog or {}), r.rating.imdbRating, r.info.title) for r in titles.cells_to_documents(spark, sf01).collect()]
    counts = {r.genre: r.titles for r in titles.genre_title_counts(spark, sf01).collect()}
    assert set(counts) == set(GENRES)
    expected_top = {}
    for g in GENRES:
        marked = [d for d in docs if d[1].get(g) == "1"]
        assert counts[g] == len(marked)
        ranked = sorted(marked, key=lambda d: d[0])
        ranked = sorted(ranked, key=lambda d: d[2], reverse=True)[:3]
        expected_top.update({(g, i + 1): d[0] for i, d in enumerate(ranked)})
    got = {(r.genre, r.rank): r._id for r in titles.genre_top_titles(spark, sf01).collect()}
    assert got == expected_top
    job = {(r.genre, r.rank): r._id for r in titles.genre_top_job(spark, sf01).collect()}
    assert job == expected_top


def _python_documents(rows):
    """Documents built line by line in plain Python, following the loading rules."""
    import math
    import re

    strict_int = re.compile(r"[+-]?[0-9]+")
    number = re.compile(r"NaN|[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")
    docs = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        if r.line_no == 1:
            continue
        f = r.line.replace("\\,", " ").replace('"', "").rstrip(",").split(",")
        if len(f) < 44:
            continue
        if not (f[5] == "" or number.fullmatch(f[5])):
            continue
        flags = f[16:44]
        if not all(strict_int.fullmatch(x) and -(2**31) <= int(x) < 2**31 for x in flags):
            continue
        if f[5] == "" or math.isnan(float(f[5])) or not float(f[5]) > 8.0:
            continue
        doc = docs.setdefault(f[1], {"_id": f[1], "info": {}, "rating": {}, "catalog": {}})
        doc["info"].update(title=f[2], url=f[4], duration=f[7], year=f[8])
        doc["rating"].update(imdbRating=f[5], ratingCount=f[6], nrOfWins=f[10], nrOfNominations=f[11])
        for g, x in zip(GENRES, flags):
            if int(x) != 0:
                doc["catalog"][g] = x
    out = []
    for d in docs.values():
        if not d["catalog"]:
            del d["catalog"]
        out.append(json.dumps(d, sort_keys=True))
    return sorted(out)


def test_documents_match_plain_python(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/title_lines.parquet").collect()
    assert _canonical(titles.cells_to_documents(spark, sf01)) == _python_documents(rows)


def test_replacing_a_table_keeps_old_versions(spark, tmp_dir):
    import os

    from quarry.sources.tables import read_stored_table, replace_table

    replace_table(spark.createDataFrame([(1,)], "x int"), f"{tmp_dir}/t")
    replace_table(spark.createDataFrame([(2,)], "x int"), f"{tmp_dir}/t")
    assert [r.x for r in read_stored_table(spark, f"{tmp_dir}/t").collect()] == [2]
    assert len([n for n in os.listdir(f"{tmp_dir}/t") if n.startswith("v-")]) == 2
