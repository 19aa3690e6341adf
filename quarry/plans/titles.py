"""Film catalog: title CSV to a sparse cell table, to documents, to top titles per genre.

A title line has 44 comma-separated fields; a comma inside a title is written
``\\,`` and becomes one space, and every ``"`` is deleted before splitting.
Lines rated strictly above 8.0 are kept and unpivoted into cells under three
families: ``info`` and ``rating`` (eight fixed fields, empty text included)
and ``catalog`` (one cell per non-zero genre flag). A title id seen on several
lines merges per cell, the latest line winning. Documents nest the cells of
each title; genre queries read the catalog map.

Plans: the cell table path (load job, then document job) groups cells by
(row key, family, qualifier) and then by row key. Documents built straight
from the kept lines use one aggregation by title id with the same per-cell
rule, which shuffles lines instead of cells. Top titles per genre are a
row-number window limited to 3, which Spark trims per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import field, is_decimal_number, is_strict_int, parsed_once, split_fields, strict_int
from quarry.operators.cells import nest_cells, unpivot_cells, upsert_cells
from quarry.operators.ranking import top_k_per_group
from quarry.operators.rules import first_failure
from quarry.plans import table_path
from quarry.session import scratch_path
from quarry.sources.lines import read_line_table, read_text_lines
from quarry.sources.tables import materialize, read_stored_table, replace_table

# The 28 genre flags, in field order (fields 16-43).
GENRES = (
    "Action", "Adult", "Adventure", "Animation", "Biography", "Comedy", "Crime",
    "Documentary", "Drama", "Family", "Fantasy", "FilmNoir", "GameShow", "History",
    "Horror", "Music", "Musical", "Mystery", "News", "RealityTV", "Romance", "SciFi",
    "Short", "Sport", "TalkShow", "Thriller", "War", "Western",
)
# Names of the 16 leading fields, in field order (fields 0-15).
LEADING_FIELDS = (
    "fn", "tid", "title", "wordsInTitle", "url", "imdbRating", "ratingCount", "duration",
    "year", "type", "nrOfWins", "nrOfNominations", "nrOfPhotos", "nrOfNewsArticles",
    "nrOfUserReviews", "nrOfGenre",
)
FIELD_NAMES = LEADING_FIELDS + GENRES
FIELD_COUNT = len(FIELD_NAMES)
INFO_FIELDS = ("duration", "title", "url", "year")
RATING_FIELDS = ("imdbRating", "nrOfNominations", "nrOfWins", "ratingCount")
RATING_THRESHOLD = 8.0
TOP_K = 3
LINE_ORDER = ("file_name", "line_no")
DEFAULT_GENRE = "Drama"


def body(lines: DataFrame) -> DataFrame:
    """Drop line 1 of each file; empty lines stay and fail the field count."""
    return lines.filter(F.col("line_no") != 1)


def _fields(line: Column) -> Column:
    cleaned = F.replace(F.replace(line, F.lit("\\,"), F.lit(" ")), F.lit('"'), F.lit(""))
    return split_fields(cleaned)


def _check_fields(threshold: float):
    def check(f: Column) -> Column:
        rating = field(f, LEADING_FIELDS.index("imdbRating"))
        flags = F.slice(f, len(LEADING_FIELDS) + 1, len(GENRES))
        reason = first_failure(
            [
                ("field_count", F.size(f) >= FIELD_COUNT),
                ("bad_rating", (rating == "") | is_decimal_number(rating)),
                ("bad_flag", F.forall(flags, is_strict_int)),
            ]
        )
        value = rating.try_cast("double")
        rated_above = F.coalesce((rating != "") & (value > threshold) & ~F.isnan(value), F.lit(False))
        keep = reason.isNull() & rated_above
        return F.struct(f.alias("_f"), reason.alias("reason"), keep.alias("keep"))

    return check


def _parsed(lines: DataFrame, threshold: float = RATING_THRESHOLD, keep=None) -> DataFrame:
    """Body lines with their field array ``_f``, ``reason`` (NULL when valid) and
    ``keep`` (valid, with a rating present and numerically above ``threshold``).

    Each line is split once and the checks read the bound array, using
    higher-order functions for the 28 flags. The condition ``keep`` takes the
    three as a struct.
    """
    return body(lines).select("file_name", "line_no", "line", parsed_once(_fields(F.col("line")), _check_fields(threshold), keep))


def _named(parsed: DataFrame, *extra: str) -> DataFrame:
    return parsed.select(
        "file_name", "line_no", *extra, *[field("_f", i).alias(n) for i, n in enumerate(FIELD_NAMES)]
    )


def scan(lines: DataFrame) -> DataFrame:
    """The 44 positional fields as text; NULL past the line's end."""
    return _named(body(lines).select("file_name", "line_no", _fields(F.col("line")).alias("_f")))


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the first check they fail."""
    return _parsed(lines, keep=lambda p: p["reason"].isNotNull()).select("file_name", "line_no", "line", "reason")


def kept(lines: DataFrame, threshold: float = RATING_THRESHOLD) -> DataFrame:
    """Valid lines whose rating is present and numerically above ``threshold``, by field name."""
    return _named(_parsed(lines, threshold, lambda p: p["keep"]))


def rating_filter(lines: DataFrame) -> DataFrame:
    """Kept lines as (file_name, line_no, tid, title, imdbRating)."""
    return kept(lines).select("file_name", "line_no", "tid", "title", "imdbRating")


def _cell_specs() -> list[tuple[str, str, Column]]:
    specs = [("info", q, F.col(q)) for q in ("title", "url", "duration", "year")]
    specs += [("rating", q, F.col(q)) for q in ("imdbRating", "ratingCount", "nrOfWins", "nrOfNominations")]
    specs += [("catalog", g, F.when(strict_int(g) != 0, F.col(g))) for g in GENRES]
    return specs


def cells(kept_lines: DataFrame) -> DataFrame:
    """Cells of each kept line, with the line's file name and number."""
    return unpivot_cells(kept_lines, "tid", _cell_specs(), keep=LINE_ORDER)


def upsert(line_cells: DataFrame) -> DataFrame:
    """Merge cells of repeated title ids per cell; the latest line wins."""
    return upsert_cells(line_cells, LINE_ORDER)


def documents_from_cells(merged: DataFrame) -> DataFrame:
    """One document per row key: catalog map, info and rating structs."""
    return nest_cells(merged, ["catalog"], {"info": INFO_FIELDS, "rating": RATING_FIELDS})


def documents_from_lines(kept_lines: DataFrame) -> DataFrame:
    """Documents straight from kept lines, in one aggregation by title id.

    Equal to nesting the upserted cells: every kept line holds all eight
    info and rating cells, so the latest line gives them all; a genre takes
    its value from the latest line whose flag is not zero.
    """
    order = [F.col(c) for c in LINE_ORDER]
    fixed = F.max(F.struct(*order, *[F.col(q) for q in INFO_FIELDS + RATING_FIELDS])).alias("_fixed")
    genre_aggs = [
        F.max(F.when(strict_int(g) != 0, F.struct(*order, F.col(g).alias("v")))).alias(f"_g_{g}") for g in GENRES
    ]
    g = kept_lines.groupBy(F.col("tid").alias("_id")).agg(fixed, *genre_aggs)
    entries = F.filter(
        F.array(*[F.when(F.col(f"_g_{x}").isNotNull(), F.struct(F.lit(x).alias("key"), F.col(f"_g_{x}.v").alias("value"))) for x in sorted(GENRES)]),
        lambda e: e.isNotNull(),
    )
    catalog = F.when(F.size(entries) > 0, F.map_from_entries(entries))
    info = F.struct(*[F.col(f"_fixed.{q}").alias(q) for q in INFO_FIELDS])
    rating = F.struct(*[F.col(f"_fixed.{q}").alias(q) for q in RATING_FIELDS])
    return g.select("_id", catalog.alias("catalog"), info.alias("info"), rating.alias("rating"))


def cells_of_documents(docs: DataFrame) -> DataFrame:
    """The merged cells that documents were built from: row_key, family, qualifier and value."""
    fixed = [
        F.struct(F.lit(family).alias("family"), F.lit(name).alias("qualifier"), F.col(f"{family}.{name}").alias("value"))
        for family, names in (("info", INFO_FIELDS), ("rating", RATING_FIELDS))
        for name in names
    ]
    entries = F.coalesce(F.map_entries("catalog"), F.array())
    genres = F.transform(entries, lambda e: F.struct(F.lit("catalog").alias("family"), e["key"].alias("qualifier"), e["value"].alias("value")))
    return docs.select(F.col("_id").alias("row_key"), F.inline(F.concat(F.array(*fixed), genres))).where("value is not null")


def newest_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """``fields`` of each title's newest valid line, whatever its rating, by ``tid``."""
    rows = _named(_parsed(lines, keep=lambda p: p["reason"].isNull()))
    return rows.groupBy("tid").agg(F.max(F.struct(*LINE_ORDER, *fields)).alias("newest")).select("tid", *(f"newest.{name}" for name in fields))


def outdated_documents(lines: DataFrame) -> DataFrame:
    """Documents whose newest valid line no longer rates above the threshold, with both ratings.

    Only lines rated above it become part of a document, so an earlier, better
    rating stays there when a title falls.
    """
    rows = _named(_parsed(lines, keep=lambda p: p["reason"].isNull()), "keep").select("tid", "imdbRating", "keep", *LINE_ORDER)
    line = F.struct(*LINE_ORDER, "imdbRating", "keep")
    newest = rows.groupBy("tid").agg(F.max(line).alias("newest"), F.max(F.when(F.col("keep"), line)).alias("stored"))
    found = newest.where("stored is not null and not newest.keep")
    return found.select(F.col("tid").alias("_id"), F.col("stored.imdbRating").alias("stored_rating"), F.col("newest.imdbRating").alias("newest_rating"))


def decade_ratings(lines: DataFrame) -> DataFrame:
    """Per genre and release decade: titles, their share of the decade's titles, and their mean rating.

    Each title counts once, by its newest valid line, and in every genre that
    marks it. It also counts under no genre, which gives the decade's total.
    """
    rows = _named(_parsed(lines, keep=lambda p: p["reason"].isNull()))
    marked = F.filter(F.array(F.lit(""), *(F.when(F.col(genre) == "1", F.lit(genre)) for genre in GENRES)), lambda genre: genre.isNotNull())
    titles = rows.groupBy("tid").agg(F.max(F.struct(*LINE_ORDER, strict_int("year").alias("year"), "imdbRating", marked.alias("genres"))).alias("newest"))
    rating = F.col("newest.imdbRating").try_cast("double")
    dated = titles.where("newest.year > 0").select(
        F.explode("newest.genres").alias("genre"), F.expr("newest.year div 10 * 10").cast("int").alias("decade"), F.when(~F.isnan(rating), rating).alias("rating")
    )
    counts = dated.groupBy("genre", "decade").agg(F.count("*").alias("titles"), F.avg("rating").alias("avg_rating"))
    total = F.max(F.when(F.col("genre") == "", F.col("titles"))).over(Window.partitionBy("decade"))
    return counts.withColumn("share", F.col("titles") / total).where("genre != ''").select("genre", "decade", "titles", "share", "avg_rating")


def filter_genre(docs: DataFrame, genre: str = DEFAULT_GENRE) -> DataFrame:
    """Documents whose catalog marks ``genre`` with exactly ``'1'``."""
    return docs.filter(F.coalesce(F.col("catalog")[genre] == "1", F.lit(False)))


def project(docs: DataFrame) -> DataFrame:
    """_id, catalog, info.title, info.url and rating.imdbRating, still nested."""
    info = F.when(
        F.col("info").isNotNull(), F.struct(F.col("info.title").alias("title"), F.col("info.url").alias("url"))
    )
    rating = F.when(F.col("rating").isNotNull(), F.struct(F.col("rating.imdbRating").alias("imdbRating")))
    return docs.select("_id", "catalog", info.alias("info"), rating.alias("rating"))


def json_export(docs: DataFrame) -> DataFrame:
    """One JSON object per document; NULL families and fields are left out."""
    return docs.select("_id", F.to_json(F.struct("_id", "catalog", "info", "rating")).alias("json"))


def _genre_rows(docs: DataFrame) -> DataFrame:
    """(genre, document) for every genre a document marks with ``'1'``."""
    exploded = docs.select("*", F.explode("catalog").alias("genre", "_flag"))
    return exploded.filter(F.col("_flag") == "1").drop("_flag")


def top_titles(docs: DataFrame, numeric: bool = False, k: int = TOP_K) -> DataFrame:
    """Top ``k`` documents per genre by rating (text order unless ``numeric``), then _id."""
    rows = _genre_rows(docs).select(
        "genre",
        "_id",
        "catalog",
        F.col("info.title").alias("title"),
        F.col("info.url").alias("url"),
        F.col("rating.imdbRating").alias("imdbRating"),
    )
    key = F.col("imdbRating").try_cast("double") if numeric else F.col("imdbRating")
    ranked = top_k_per_group(rows, ["genre"], [key.desc_nulls_last(), F.col("_id").asc()], k)
    return ranked.select("genre", "rank", "_id", "catalog", "title", "url", "imdbRating")


def genre_counts(docs: DataFrame) -> DataFrame:
    """Documents marked ``'1'`` for each of the 28 genres, zero included.

    One global aggregation with a counter per genre, then an unpivot: no
    join against a genre list and no shuffle of documents.
    """
    counts = docs.agg(*[F.count_if(F.col("catalog")[g] == "1").alias(g) for g in GENRES])
    return counts.unpivot([], list(GENRES), "genre", "titles").select("genre", F.col("titles").cast("bigint"))


def top_titles_json(docs: DataFrame) -> DataFrame:
    """Top titles per genre with each document's projection as JSON."""
    top = top_titles(docs)
    info = F.when(F.col("title").isNotNull() | F.col("url").isNotNull(), F.struct("title", "url"))
    rating = F.when(F.col("imdbRating").isNotNull(), F.struct("imdbRating"))
    doc = F.struct("_id", "catalog", info.alias("info"), rating.alias("rating"))
    return top.select("genre", "rank", "_id", F.to_json(doc).alias("json"))


# Jobs over stored tables.


def run_load_job(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Make the merged cells of ``lines`` the current version of ``table``.

    Malformed lines become the current version of ``table`` + ``"_rejects"``.
    Each version is partitioned by family, so the three families are separate
    folders. Earlier versions are left in place, never deleted.
    """
    # parsed once; what is shuffled are lines, of which each gives some ten cells
    parsed = materialize(spark, _parsed(lines, keep=lambda p: p["keep"] | p["reason"].isNotNull()), "title-lines")
    replace_table(parsed.where("reason is not null").select("file_name", "line_no", "line", "reason"), table.rstrip("/") + "_rejects")
    merged = cells_of_documents(documents_from_lines(_named(parsed.where("keep"))))
    replace_table(merged, table, partition_by=["family"])
    return read_stored_table(spark, table).select("row_key", "family", "qualifier", "value")


def run_load_job_on_files(spark: SparkSession, input_path: str, table: str) -> DataFrame:
    """The load job on raw title CSV files."""
    return run_load_job(spark, read_text_lines(spark, input_path), table)


def run_document_job(spark: SparkSession, source_table: str, target_table: str) -> DataFrame:
    """Scan the cell table in full and replace the document table with a new version.

    The source is resolved first, so a missing source stops the job before
    the target is touched.
    """
    merged = read_stored_table(spark, source_table).select("row_key", "family", "qualifier", "value")
    docs = documents_from_cells(merged)
    replace_table(docs, target_table)
    return read_stored_table(spark, target_table)


def run_genre_top_job(spark: SparkSession, document_table: str, output_path: str) -> DataFrame:
    """Top three titles of each genre from the stored documents, written as JSON lines
    to ``output_path``, which must not exist yet."""
    result = top_titles_json(read_stored_table(spark, document_table))
    result.write.mode("errorifexists").json(output_path)
    return spark.read.schema("genre string, rank int, _id string, json string").json(output_path)


# Queries over a folder of stored line tables.


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "title_lines"))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents_from_lines(kept(_lines(spark, data_dir)))


def title_csv_scan(spark, data_dir):
    """The 44 positional text fields of every title line after the header."""
    return scan(_lines(spark, data_dir))


def title_rejects(spark, data_dir):
    """Title lines that cannot be loaded, with the first check they fail."""
    return rejects(_lines(spark, data_dir))


def title_rating_filter(spark, data_dir):
    """Valid title lines rated strictly above 8.0: id, title and rating."""
    return rating_filter(_lines(spark, data_dir))


def title_cells(spark, data_dir):
    """Sparse cells of every kept title line, with the line they came from."""
    return cells(kept(_lines(spark, data_dir)))


def cell_upsert(spark, data_dir):
    """Cells merged per title id, family and qualifier; the latest line wins."""
    return upsert(cells(kept(_lines(spark, data_dir))))


def cells_to_documents(spark, data_dir):
    """One nested document per title id with catalog, info and rating."""
    return _docs(spark, data_dir)


def document_filter(spark, data_dir, genre: str = DEFAULT_GENRE):
    """Documents whose catalog marks the given genre with exactly 1."""
    return filter_genre(_docs(spark, data_dir), genre)


def document_project(spark, data_dir):
    """Documents reduced to id, catalog, title, url and rating."""
    return project(_docs(spark, data_dir))


def genre_top_titles(spark, data_dir):
    """Top three documents per genre by rating compared as text."""
    return top_titles(_docs(spark, data_dir))


def genre_top_titles_numeric(spark, data_dir):
    """Top three documents per genre by rating compared as a number."""
    return top_titles(_docs(spark, data_dir), numeric=True)


def documents_json_export(spark, data_dir):
    """Every document as one JSON object, absent sections left out."""
    return json_export(_docs(spark, data_dir))


def genre_title_counts(spark, data_dir):
    """Documents marked with each of the 28 genres, zero included."""
    return genre_counts(_docs(spark, data_dir))


def title_load_job(spark, data_dir):
    """Load the title lines into a fresh cell table in the scratch folder."""
    return run_load_job(spark, _lines(spark, data_dir), scratch_path(spark, "title-cells"))


def title_document_job(spark, data_dir):
    """Load job, then the document job from its stored cell table."""
    cells_table = scratch_path(spark, "title-cells")
    run_load_job(spark, _lines(spark, data_dir), cells_table)
    return run_document_job(spark, cells_table, scratch_path(spark, "title-documents"))


def genre_top_job(spark, data_dir):
    """Load, document and genre jobs in turn, each reading the table the last one stored."""
    cells_table = scratch_path(spark, "title-cells")
    docs_table = scratch_path(spark, "title-documents")
    run_load_job(spark, _lines(spark, data_dir), cells_table)
    run_document_job(spark, cells_table, docs_table)
    return run_genre_top_job(spark, docs_table, scratch_path(spark, "genre-top-json"))


def repeat_changes(line_cells: DataFrame) -> DataFrame:
    """Title ids loaded from more than one line, with how many cells the lines disagree on.

    Every kept line holds an ``info``/``title`` cell, so its count is the
    number of lines. Two aggregations (per cell, then per title), no join.
    """
    per_cell = line_cells.groupBy("row_key", "family", "qualifier").agg(
        F.count("*").alias("_lines"), F.count_distinct("value").alias("_values")
    )
    is_title = (F.col("family") == "info") & (F.col("qualifier") == "title")
    per_title = per_cell.groupBy("row_key").agg(
        F.max(F.when(is_title, F.col("_lines"))).alias("lines"),
        F.count_if(F.col("_values") > 1).alias("changed_cells"),
    )
    return per_title.filter(F.col("lines") > 1)


def title_repeat_changes(spark, data_dir):
    """Title ids loaded from several kept lines, with the cells the lines disagree on."""
    return repeat_changes(cells(kept(_lines(spark, data_dir))))


def outdated_title_documents(spark, data_dir):
    """Stored documents whose newest catalog line no longer rates above 8.0."""
    return outdated_documents(_lines(spark, data_dir))


def genre_decade_ratings(spark, data_dir):
    """Titles, their share and their mean rating per genre and release decade."""
    return decade_ratings(_lines(spark, data_dir))
