"""Every query with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from quarry.plans import air_quality, houses, titles
from quarry.plans.sql import oracle_queries
from quarry.streaming import jobs
from tests.helpers import duckdb_rows, normalize, rows_of

TABLES = ["house_lines", "title_lines", "station_lines", "reading_topic", "daily_topic", "saved_state"]
QUERIES = {
    **{n: getattr(houses, n) for n in oracle_queries() if n.startswith("house_")},
    "title_rejects": titles.title_rejects,
    "title_rating_filter": titles.title_rating_filter,
    "reading_day_key": air_quality.reading_day_key,
    "reading_day_coverage": air_quality.reading_day_coverage,
    "stream_daily_state": jobs.stream_daily_state,
    "stream_initial_state": jobs.stream_initial_state,
    "daily_mean_batch": air_quality.daily_mean_batch,
    "stream_daily_mean": jobs.stream_daily_mean,
    "daily_subscribe": air_quality.daily_subscribe,
    "yearly_peak": air_quality.yearly_peak,
    "stream_yearly_peak": jobs.stream_yearly_peak,
    "yearly_peak_job": air_quality.yearly_peak_job,
    "air_quality_batch_job": air_quality.air_quality_batch_job,
    "title_csv_scan": titles.title_csv_scan,
    "title_cells": titles.title_cells,
    "cell_upsert": titles.cell_upsert,
    "title_load_job": titles.title_load_job,
    "genre_title_counts": titles.genre_title_counts,
    "station_rejects": air_quality.station_rejects,
    "station_publish_job": air_quality.station_publish_job,
    "stream_daily_mean_deduplicated": jobs.stream_daily_mean_deduplicated,
    "air_quality_stream_job": jobs.air_quality_stream_job,
    "house_neighborhood_variants": houses.house_neighborhood_variants,
    "reading_replays": air_quality.reading_replays,
    "title_repeat_changes": titles.title_repeat_changes,
}


def test_every_reference_sql_has_a_query():
    assert set(oracle_queries()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf01, name):
    got = normalize(rows_of(QUERIES[name](spark, sf01)))
    want = normalize(duckdb_rows(sf01, oracle_queries()[name], TABLES))
    assert got == want
