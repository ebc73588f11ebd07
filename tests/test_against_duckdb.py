"""Each query against a direct DuckDB statement of what it returns.

The DuckDB side pairs every part with every observation of its airport and
deduplicates with row_number, so it shares nothing with the Spark plans.
Runs on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

import pytest

from roadstar.plans import (
    accidents,
    duckdb_sql as sql,
    reports,
    star_jobs,
    weather,
)
from table_checks import assert_same_rows, data_dir, duck_query

# Dimension queries whose ids are hashes: compare the natural columns.
NATURAL = {
    "weather_dimension": (weather.weather_dimension_job, sql.WEATHER_DIMENSION_SQL),
    "place_dimension": (star_jobs.place_dimension_job, sql.PLACE_DIMENSION_SQL),
    "sun_dimension": (star_jobs.sun_dimension_job, sql.SUN_DIMENSION_SQL),
    "star_key_lookup": (star_jobs.star_key_lookup, sql.STAR_KEY_LOOKUP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(NATURAL))
def test_dimension_matches_duckdb(spark, name, folder):
    fn, statement = NATURAL[name]
    source = data_dir(folder)
    expected = duck_query(source, statement)
    got = fn(spark, source).select(*expected.columns)
    assert_same_rows(got, expected)
