"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the stored tables as views named after them and returns
the same columns as the query of the same name. They are independent
restatements used to check the DataFrame plans, not part of those plans.
"""

from __future__ import annotations

# Houses: a line is split after stripping trailing commas; field k (from 0) is f[k + 1].
_HOUSE_INT = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
_HOUSE_FIELDS = {"lot_area": 5, "neighborhood": 13, "year_built": 20, "year_remod": 21, "year_sold": 78, "sale_price": 81}
_HOUSE_NUMBERS = ("lot_area", "year_built", "year_remod", "year_sold", "sale_price")

HOUSE_CHECKED_SQL = f"""
WITH scanned AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM house_lines WHERE line_no <> 1 AND line <> ''
), raw AS (
  SELECT file_name, line_no, line, len(f) AS n_fields,
         {", ".join(f"f[{i}] AS raw_{n}" for n, i in _HOUSE_FIELDS.items())}
  FROM scanned
)
SELECT *,
  CASE WHEN n_fields <> 81 THEN 'field_count'
       WHEN raw_neighborhood = '' THEN 'missing_key'
       WHEN NOT ({" AND ".join(_HOUSE_INT.format(x=f"raw_{n}") for n in _HOUSE_NUMBERS)}) THEN 'not_integer'
       WHEN NOT ({" AND ".join(f"TRY_CAST(raw_{n} AS INTEGER) > 0" for n in _HOUSE_NUMBERS)}) THEN 'not_positive'
  END AS reason,
  {", ".join(f"TRY_CAST(raw_{n} AS INTEGER) AS {n}" for n in _HOUSE_NUMBERS)}
FROM raw
"""

HOUSE_VALIDATE_SQL = f"""
SELECT file_name, line_no, raw_neighborhood AS neighborhood, {", ".join(_HOUSE_NUMBERS)}
FROM ({HOUSE_CHECKED_SQL}) c WHERE reason IS NULL
"""

HOUSE_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({HOUSE_CHECKED_SQL}) c WHERE reason IS NOT NULL
"""

HOUSE_REJECT_SUMMARY_SQL = f"""
SELECT file_name, count(*) AS scanned, count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'missing_key') AS missing_key,
       count(*) FILTER (WHERE reason = 'not_integer') AS not_integer,
       count(*) FILTER (WHERE reason = 'not_positive') AS not_positive
FROM ({HOUSE_CHECKED_SQL}) c GROUP BY file_name
"""


def _house_stats_sql(value: str) -> str:
    details = "lot_area, year_built, year_remod, year_sold"
    return f"""
WITH h AS (SELECT neighborhood, {details}, {value} AS v FROM ({HOUSE_VALIDATE_SQL}) x),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY neighborhood ORDER BY v DESC, {details}) AS top,
            row_number() OVER (PARTITION BY neighborhood ORDER BY v ASC, {details}) AS bottom
  FROM h
)
SELECT neighborhood,
  max(v) FILTER (WHERE top = 1) AS max_value,
  max(lot_area) FILTER (WHERE top = 1) AS max_lot_area,
  max(year_built) FILTER (WHERE top = 1) AS max_year_built,
  max(year_remod) FILTER (WHERE top = 1) AS max_year_remod,
  max(year_sold) FILTER (WHERE top = 1) AS max_year_sold,
  avg(v) AS mean_value,
  max(v) FILTER (WHERE bottom = 1) AS min_value,
  max(lot_area) FILTER (WHERE bottom = 1) AS min_lot_area,
  max(year_built) FILTER (WHERE bottom = 1) AS min_year_built,
  max(year_remod) FILTER (WHERE bottom = 1) AS min_year_remod,
  max(year_sold) FILTER (WHERE bottom = 1) AS min_year_sold,
  count(*) AS houses
FROM ranked GROUP BY neighborhood
"""


HOUSE_PRICE_STATS_SQL = _house_stats_sql("CAST(sale_price AS DOUBLE)")
HOUSE_SQFT_STATS_SQL = _house_stats_sql("CAST(sale_price AS DOUBLE) / CAST(lot_area AS DOUBLE)")


def _house_report_part(metric: str, stats_sql: str) -> str:
    return f"""
SELECT neighborhood, '{metric}' AS metric, 'max' AS stat, max_value AS value, max_lot_area AS lot_area,
       max_year_built AS year_built, max_year_remod AS year_remod, max_year_sold AS year_sold FROM ({stats_sql}) s
UNION ALL
SELECT neighborhood, '{metric}', 'mean', mean_value, NULL, NULL, NULL, NULL FROM ({stats_sql}) s
UNION ALL
SELECT neighborhood, '{metric}', 'min', min_value, min_lot_area, min_year_built, min_year_remod, min_year_sold FROM ({stats_sql}) s
"""


HOUSE_REPORT_SQL = (
    _house_report_part("per_house", HOUSE_PRICE_STATS_SQL)
    + "UNION ALL"
    + _house_report_part("per_square_foot", HOUSE_SQFT_STATS_SQL)
)

HOUSE_PROJECT_SQL = f"""
SELECT file_name, line_no, {", ".join(f"raw_{n} AS {n}" for n in _HOUSE_FIELDS)}
FROM ({HOUSE_CHECKED_SQL}) c WHERE n_fields = 81
"""

HOUSE_LINES_SCAN_SQL = "SELECT file_name, line_no, line FROM house_lines WHERE line_no <> 1 AND line <> ''"



# Titles: '\,' becomes a space, '"' is deleted, trailing commas are stripped, then split.
_TITLE_INT = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"

TITLE_CHECKED_SQL = f"""
WITH split AS (
  SELECT file_name, line_no, line,
         string_split(rtrim(replace(replace(line, chr(92) || ',', ' '), '"', ''), ','), ',') AS f
  FROM title_lines WHERE line_no <> 1
)
SELECT file_name, line_no, line, f,
  CASE WHEN len(f) < 44 THEN 'field_count'
       WHEN NOT (f[6] = '' OR regexp_full_match(f[6], 'NaN|[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')) THEN 'bad_rating'
       WHEN NOT list_bool_and(list_transform(list_slice(f, 17, 44), lambda x: {_TITLE_INT.format(x="x")})) THEN 'bad_flag'
  END AS reason
FROM split
"""

TITLE_REJECTS_SQL = f"SELECT file_name, line_no, line, reason FROM ({TITLE_CHECKED_SQL}) c WHERE reason IS NOT NULL"

TITLE_RATING_FILTER_SQL = f"""
SELECT file_name, line_no, f[2] AS tid, f[3] AS title, f[6] AS imdbRating
FROM ({TITLE_CHECKED_SQL}) c
WHERE reason IS NULL AND f[6] <> '' AND TRY_CAST(f[6] AS DOUBLE) > 8.0 AND NOT isnan(TRY_CAST(f[6] AS DOUBLE))
"""

# Readings: a message of a matching topic whose value is UTF-8 text of 13 fields with a
# calendar date in fields 1-3 and 'NA' or an integer in field 5.
_READING_INT = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"

READINGS_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", string_split(rtrim(try(decode(value)), ','), ',') AS f
  FROM reading_topic
  WHERE regexp_full_match(topic, 'airq\\.pm25\\..*', 'i') AND try(decode(value)) IS NOT NULL
), typed AS (
  SELECT topic, "partition", "offset", f,
         CASE WHEN {_READING_INT.format(x="f[2]")} THEN CAST(f[2] AS INTEGER) END AS y,
         CASE WHEN {_READING_INT.format(x="f[3]")} THEN CAST(f[3] AS INTEGER) END AS mo,
         CASE WHEN {_READING_INT.format(x="f[4]")} THEN CAST(f[4] AS INTEGER) END AS d
  FROM m WHERE len(f) = 13
)
SELECT topic, "partition", "offset",
       CAST(y AS VARCHAR) || '/' || CAST(mo AS VARCHAR) || '/' || CAST(d AS VARCHAR) AS day,
       f[5] AS hour, CASE WHEN f[6] = 'NA' THEN NULL ELSE CAST(f[6] AS INTEGER) END AS pm25
FROM typed
WHERE try(make_date(y, mo, d)) IS NOT NULL AND (f[6] = 'NA' OR {_READING_INT.format(x="f[6]")})
"""

DAY_STATE_SQL = f"""
SELECT topic, day, CAST(coalesce(sum(pm25), 0) AS BIGINT) AS sum, count(*) AS count, count(pm25) AS valid_count
FROM ({READINGS_SQL}) r GROUP BY topic, day
"""

COMPLETE_DAYS_SQL = f"""
SELECT topic, day, CAST(sum // 24 AS INTEGER) AS mean FROM ({DAY_STATE_SQL}) s WHERE valid_count = 24
"""

DAY_COVERAGE_SQL = f"""
SELECT topic, day, count(*) AS readings, count(pm25) AS valid, count(DISTINCT hour) AS distinct_hours,
       count(pm25) = 24 AS complete
FROM ({READINGS_SQL}) r GROUP BY topic, day
"""

SEEDED_STATE_SQL = f"""
SELECT s.topic, s.day, CAST(s.sum + coalesce(v.sum, 0) AS BIGINT) AS sum,
       CAST(s.count + coalesce(v.count, 0) AS BIGINT) AS count,
       CAST(s.valid_count + coalesce(v.valid_count, 0) AS BIGINT) AS valid_count
FROM ({DAY_STATE_SQL}) s LEFT JOIN saved_state v ON s.topic = v.topic AND s.day = v.day
"""


def _peaks_sql(means_sql: str) -> str:
    return f"""
WITH m AS (
  SELECT topic, day, mean, split_part(day, '/', 1) AS year,
         make_date(CAST(split_part(day, '/', 1) AS INTEGER), CAST(split_part(day, '/', 2) AS INTEGER),
                   CAST(split_part(day, '/', 3) AS INTEGER)) AS date
  FROM ({means_sql}) x
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, year ORDER BY mean DESC, date, day) AS rn FROM m
)
SELECT topic, year, day, mean FROM ranked WHERE rn = 1
"""


DAILY_MEANS_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", try(decode(key)) AS day,
         ('0x' || hex(value))::BIGINT AS u
  FROM daily_topic
  WHERE key IS NOT NULL AND value IS NOT NULL AND octet_length(value) = 4
)
SELECT topic, "partition", "offset", day,
       CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS mean
FROM m
WHERE regexp_full_match(day, '[0-9]+/[0-9]+/[0-9]+')
  AND try(make_date(TRY_CAST(split_part(day, '/', 1) AS INTEGER), TRY_CAST(split_part(day, '/', 2) AS INTEGER),
                    TRY_CAST(split_part(day, '/', 3) AS INTEGER))) IS NOT NULL
"""

YEARLY_PEAK_SQL = _peaks_sql(DAILY_MEANS_SQL)
READING_YEARLY_PEAK_SQL = _peaks_sql(COMPLETE_DAYS_SQL)



# Title cells, the per-cell merge and genre counts.
_TITLE_NAMES = (
    "fn", "tid", "title", "wordsInTitle", "url", "imdbRating", "ratingCount", "duration",
    "year", "type", "nrOfWins", "nrOfNominations", "nrOfPhotos", "nrOfNewsArticles",
    "nrOfUserReviews", "nrOfGenre",
)
# The 28 genre flags in field order (fields 16-43).
_GENRES = (
    "Action", "Adult", "Adventure", "Animation", "Biography", "Comedy", "Crime",
    "Documentary", "Drama", "Family", "Fantasy", "FilmNoir", "GameShow", "History",
    "Horror", "Music", "Musical", "Mystery", "News", "RealityTV", "Romance", "SciFi",
    "Short", "Sport", "TalkShow", "Thriller", "War", "Western",
)

TITLE_CSV_SCAN_SQL = f"""
SELECT file_name, line_no,
  {", ".join(f"f[{k + 1}] AS {n}" for k, n in enumerate(_TITLE_NAMES + _GENRES))}
FROM (
  SELECT file_name, line_no,
         string_split(rtrim(replace(replace(line, chr(92) || ',', ' '), '"', ''), ','), ',') AS f
  FROM title_lines WHERE line_no <> 1
) s
"""

_TITLE_FIXED_CELLS = (
    ("info", "title", 3), ("info", "url", 5), ("info", "duration", 8), ("info", "year", 9),
    ("rating", "imdbRating", 6), ("rating", "ratingCount", 7), ("rating", "nrOfWins", 11),
    ("rating", "nrOfNominations", 12),
)

TITLE_CELLS_SQL = f"""
WITH kept AS (SELECT file_name, line_no, f FROM ({TITLE_CHECKED_SQL}) c
  WHERE reason IS NULL AND f[6] <> '' AND TRY_CAST(f[6] AS DOUBLE) > 8.0 AND NOT isnan(TRY_CAST(f[6] AS DOUBLE)))
{" UNION ALL ".join(
    f"SELECT file_name, line_no, f[2] AS row_key, '{fam}' AS family, '{q}' AS qualifier, f[{k}] AS value FROM kept"
    for fam, q, k in _TITLE_FIXED_CELLS
)}
UNION ALL
{" UNION ALL ".join(
    f"SELECT file_name, line_no, f[2], 'catalog', '{g}', f[{17 + k}] FROM kept WHERE CAST(f[{17 + k}] AS INTEGER) <> 0"
    for k, g in enumerate(_GENRES)
)}
"""

CELL_UPSERT_SQL = f"""
SELECT row_key, family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({TITLE_CELLS_SQL}) c
) x WHERE rn = 1
"""

GENRE_TITLE_COUNTS_SQL = f"""
WITH genres(genre) AS (VALUES {", ".join(f"('{g}')" for g in _GENRES)}),
marked AS (SELECT qualifier AS genre, count(*) AS n FROM ({CELL_UPSERT_SQL}) u
           WHERE family = 'catalog' AND value = '1' GROUP BY qualifier)
SELECT g.genre, CAST(coalesce(m.n, 0) AS BIGINT) AS titles FROM genres g LEFT JOIN marked m ON g.genre = m.genre
"""

# Station files: headers start with 'No,'; a publishable line has 13 fields and an integer key.
_STATION_SPLIT = f"""
SELECT file_name, line_no, line, string_split(rtrim(line, ','), ',') AS f FROM station_lines
WHERE NOT starts_with(line, 'No,')
"""

STATION_REJECTS_SQL = f"""
SELECT file_name, line_no, line,
  CASE WHEN len(f) <> 13 THEN 'field_count' ELSE 'bad_key' END AS reason
FROM ({_STATION_SPLIT}) s
WHERE len(f) <> 13 OR NOT {_READING_INT.format(x="f[1]")}
"""

STATION_PUBLISH_SQL = f"""
SELECT 'airq.pm25.' || regexp_replace(file_name, '[.]csv$', '') AS topic, CAST(f[1] AS INTEGER) AS key, line AS value
FROM ({_STATION_SPLIT}) s
WHERE len(f) = 13 AND {_READING_INT.format(x="f[1]")}
"""

DEDUPLICATED_MEANS_SQL = f"""
WITH once AS (
  SELECT DISTINCT r.topic, r.day, r.hour, r.pm25, t.value
  FROM ({READINGS_SQL}) r JOIN reading_topic t
    ON r.topic = t.topic AND r."partition" = t."partition" AND r."offset" = t."offset"
)
SELECT topic, day, CAST(sum(pm25) // 24 AS INTEGER) AS mean
FROM once GROUP BY topic, day HAVING count(pm25) = 24
"""

PUBLISHED_MEANS_SQL = f"""
SELECT regexp_replace(topic, 'pm25', 'daily', 'i') AS topic, day, mean FROM ({COMPLETE_DAYS_SQL}) m
"""


HOUSE_NEIGHBORHOOD_VARIANTS_SQL = f"""
WITH spellings AS (SELECT neighborhood, count(*) AS houses FROM ({HOUSE_VALIDATE_SQL}) v GROUP BY neighborhood)
SELECT lower(trim(neighborhood)) AS neighborhood_key, neighborhood, houses,
       count(*) OVER (PARTITION BY lower(trim(neighborhood))) AS spellings
FROM spellings
"""

READING_REPLAYS_SQL = """
SELECT topic, count(*) AS messages, count(DISTINCT coalesce(hex(value), '<null>')) AS distinct_values,
       count(*) - count(DISTINCT coalesce(hex(value), '<null>')) AS replays
FROM reading_topic WHERE regexp_full_match(topic, 'airq\\.pm25\\..*', 'i') GROUP BY topic
"""

TITLE_REPEAT_CHANGES_SQL = f"""
WITH per_cell AS (
  SELECT row_key, family, qualifier, count(*) AS lines, count(DISTINCT value) AS n_values
  FROM ({TITLE_CELLS_SQL}) c GROUP BY row_key, family, qualifier
)
SELECT row_key, max(lines) FILTER (WHERE family = 'info' AND qualifier = 'title') AS lines,
       count(*) FILTER (WHERE n_values > 1) AS changed_cells
FROM per_cell GROUP BY row_key
HAVING max(lines) FILTER (WHERE family = 'info' AND qualifier = 'title') > 1
"""


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {
        "house_lines_scan": HOUSE_LINES_SCAN_SQL,
        "house_project": HOUSE_PROJECT_SQL,
        "house_validate": HOUSE_VALIDATE_SQL,
        "house_rejects": HOUSE_REJECTS_SQL,
        "house_reject_summary": HOUSE_REJECT_SUMMARY_SQL,
        "house_price_stats": HOUSE_PRICE_STATS_SQL,
        "house_sqft_stats": HOUSE_SQFT_STATS_SQL,
        "house_report": HOUSE_REPORT_SQL,
        "title_rejects": TITLE_REJECTS_SQL,
        "title_rating_filter": TITLE_RATING_FILTER_SQL,
        "reading_day_key": READINGS_SQL,
        "reading_day_coverage": DAY_COVERAGE_SQL,
        "stream_daily_state": DAY_STATE_SQL,
        "stream_initial_state": SEEDED_STATE_SQL,
        "daily_mean_batch": COMPLETE_DAYS_SQL,
        "stream_daily_mean": COMPLETE_DAYS_SQL,
        "daily_subscribe": DAILY_MEANS_SQL,
        "yearly_peak": YEARLY_PEAK_SQL,
        "stream_yearly_peak": YEARLY_PEAK_SQL,
        "yearly_peak_job": YEARLY_PEAK_SQL,
        "air_quality_batch_job": READING_YEARLY_PEAK_SQL,
        "title_csv_scan": TITLE_CSV_SCAN_SQL,
        "title_cells": TITLE_CELLS_SQL,
        "cell_upsert": CELL_UPSERT_SQL,
        "title_load_job": CELL_UPSERT_SQL,
        "genre_title_counts": GENRE_TITLE_COUNTS_SQL,
        "station_rejects": STATION_REJECTS_SQL,
        "station_publish_job": STATION_PUBLISH_SQL,
        "stream_daily_mean_deduplicated": DEDUPLICATED_MEANS_SQL,
        "air_quality_stream_job": PUBLISHED_MEANS_SQL,
        "house_report_job": HOUSE_REPORT_SQL,
        "house_neighborhood_variants": HOUSE_NEIGHBORHOOD_VARIANTS_SQL,
        "reading_replays": READING_REPLAYS_SQL,
        "title_repeat_changes": TITLE_REPEAT_CHANGES_SQL,
    }
