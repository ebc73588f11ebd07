"""Physical plans: no Python evaluation, no Cartesian products, pushed filters and pruned scans."""

import pytest

from roadstar.plans import accidents, reports, star_jobs, weather

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [star_jobs.facts_slots, star_jobs.facts_start, star_jobs.nearest_weather_gap,
                                 reports.airport_weather_coverage, reports.flag_cube_job,
                                 weather.weather_dimension_job])
def test_no_python_or_pairing_operators(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_region_choice_and_columns_reach_the_scan(spark, sf001):
    df = accidents.accident_files_read(spark, sf001, regions=["Mountain"]).select("id", "region")
    plan = _plan(df)
    assert "EqualTo(region,Mountain)" in plan
    assert "ReadSchema: struct<id:string,region:string>" in plan


def test_dedup_reduces_map_side(spark, sf001):
    plan = _plan(accidents.accident_dedup(spark, sf001))
    assert "partial_min" in plan
