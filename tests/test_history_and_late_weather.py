"""Versions of the warehouse, and log lines that arrive after it was stored."""

import os

import pytest

from roadstar.plans import history, star_jobs, warehouse as wh
from roadstar.plans.accidents import zips_for
from roadstar.sources.inputs import read_accident_reports, read_weather_log
from table_checks import rows_of


def test_versions_stay_readable_until_forgotten(spark, sf001):
    kept = history.WarehouseHistory(spark, "wh_history")
    zips, lines = zips_for(spark, sf001), read_weather_log(spark, sf001)
    chosen = (("Mountain",), ("Pacific",), ("Eastern",))
    names = [kept.refresh(read_accident_reports(spark, sf001, regions), zips, lines) for regions in chosen]
    expected = [rows_of(star_jobs.facts_start(spark, sf001, regions).toPandas()) for regions in chosen]
    assert [rows_of(kept.facts(name).toPandas()) for name in names] == expected

    folders = [os.path.dirname(wh.published_folders(spark, "wh_history", name)["f_facts"]).removeprefix("file:") for name in names]
    kept.forget_oldest()
    assert [os.path.exists(folder) for folder in folders] == [False, True, True]
    assert {r.version for r in history.versions(spark, "wh_history").collect()} == set(names[1:]) == set(kept.versions)
    assert [rows_of(kept.facts(name).toPandas()) for name in names[1:]] == expected[1:]
    with pytest.raises(LookupError):
        kept.facts(names[0])
    kept.forget_oldest()
    with pytest.raises(ValueError):
        kept.forget_oldest()


def test_tables_that_a_later_version_names_are_not_removed(spark, sf001):
    kept = history.WarehouseHistory(spark, "wh_shared")
    zips, lines = zips_for(spark, sf001), read_weather_log(spark, sf001)
    mountain = read_accident_reports(spark, sf001, ["Mountain"])
    first = kept.refresh(mountain, zips, lines)
    weather = wh.published_folders(spark, "wh_shared", first)["w_weather"]
    kept.refresh(mountain, zips, lines)
    wh.publish(spark, "wh_shared", {"w_weather": weather})
    kept.forget_oldest()
    assert wh.read_warehouse_table(spark, "wh_shared", "w_weather").count() > 0
