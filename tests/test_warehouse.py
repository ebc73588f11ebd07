"""Stored warehouse invariants: ids, resolution, repeatable refresh, restart, incremental merge."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from table_checks import rows_of
from roadstar.plans import star_jobs, warehouse as wh
from roadstar.plans.warehouse import SurrogateKeyError


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    counts = {r.table_name: r.row_count for r in wh.refresh_warehouse(spark, sf001, "wh_test", "slots").collect()}
    return counts


def test_ids_positive_unique_and_facts_resolve(spark, refreshed):
    tables = {t: wh.read_warehouse_table(spark, "wh_test", t) for t in refreshed}
    for r in wh.surrogate_key_report(tables).collect():
        assert r.rows == r.distinct_ids and r.bad_ids == 0, r
    for r in wh.fact_integrity_report(tables).collect():
        assert r.unresolved == 0 and r.fact_rows == refreshed["f_facts"], r


def test_stored_facts_equal_the_fact_query(spark, sf001, refreshed):
    stored = wh.facts_with_natural_keys(spark, "wh_test").toPandas()
    assert rows_of(stored) == rows_of(star_jobs.facts_slots(spark, sf001).toPandas())


def test_refresh_after_a_stop_gives_the_same_warehouse(spark, sf001, refreshed):
    before = {t: rows_of(spark.table(f"wh_test.{t}").toPandas()) for t in refreshed}
    spark.sql("DROP TABLE wh_test.w_sun")
    place = spark.table("wh_test.w_place")
    spark.createDataFrame(place.limit(3).collect(), place.schema).write.insertInto("wh_test.w_place")
    again = {r.table_name: r.row_count for r in wh.refresh_warehouse(spark, sf001, "wh_test", "slots").collect()}
    assert again == refreshed
    assert {t: rows_of(spark.table(f"wh_test.{t}").toPandas()) for t in refreshed} == before


def test_collision_fails_before_publishing(spark):
    schema = "sunrise_sunset string, civil_twilight string, id long"
    good, bad = wh.new_run(spark, "wh_collide"), wh.new_run(spark, "wh_collide")
    wh.stage(spark.createDataFrame([("Day", "Day", 5)], schema), good, "w_sun")
    wh.promote(spark, "wh_collide", good, ["w_sun"])
    wh.stage(spark.createDataFrame([("Day", "Day", 1), ("Night", "Night", 1)], schema), bad, "w_sun")
    with pytest.raises(SurrogateKeyError):
        wh.promote(spark, "wh_collide", bad, ["w_sun"])
    assert [tuple(r) for r in wh.read_warehouse_table(spark, "wh_collide", "w_sun").collect()] == [("Day", "Day", 5)]
    assert [tuple(r) for r in spark.table("wh_collide.w_sun").collect()] == [("Day", "Day", 5)]


def test_runs_that_overlap_leave_one_whole_warehouse(spark, sf001, refreshed):
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(job, spark, sf001, "wh_overlap") for job in
                (wh.warehouse_refresh_slots, wh.warehouse_refresh_slots, wh.time_dimension_load)]
        first, second, times = [run.result() for run in runs]
    assert {r.table_name: r.row_count for r in first.collect()} == refreshed
    assert {r.table_name: r.row_count for r in second.collect()} == refreshed
    assert rows_of(times.toPandas()) == rows_of(star_jobs.time_dimension_start(spark, sf001).toPandas())
    assert rows_of(wh.facts_with_natural_keys(spark, "wh_overlap").toPandas()) == \
        rows_of(star_jobs.facts_slots(spark, sf001).toPandas())


def test_roundtrip_keeps_rows_and_types(spark, sf001):
    back = wh.stored_table_roundtrip(spark, sf001, "wh_round")
    assert [f.dataType.simpleString() for f in back.schema.fields] == \
        ["timestamp_ntz", "string", "double", "double", "string", "bigint"]
    from roadstar.plans.weather import weather_dimension_job
    assert rows_of(back.toPandas()) == rows_of(weather_dimension_job(spark, sf001).toPandas())


def test_reset_then_refresh(spark, sf001):
    wh.refresh_warehouse(spark, sf001, "wh_reset", "start")
    assert "wh_reset" in wh.reset_warehouse(spark, "wh_reset")
    assert not spark.catalog.tableExists("wh_reset.f_facts")
    counts = {r.table_name: r.row_count for r in wh.refresh_warehouse(spark, sf001, "wh_reset", "start").collect()}
    assert counts["f_facts"] == star_jobs.facts_start(spark, sf001).count()


def test_refresh_attaches_to_folders_the_catalog_forgot(spark, sf001):
    first = {r.table_name: r.row_count for r in wh.refresh_warehouse(spark, sf001, "wh_forget", "start").collect()}
    for table in first:
        spark.sql(f"DROP TABLE wh_forget.{table}")
    again = {r.table_name: r.row_count for r in wh.refresh_warehouse(spark, sf001, "wh_forget", "start").collect()}
    assert again == first


def test_command_line_refresh_and_job(spark, sf001, scratch, capsys):
    from roadstar.__main__ import main
    main(["refresh", "--source", sf001, "--database", "wh_cli", "--grain", "slots"])
    assert '"f_facts"' in capsys.readouterr().out
    out = f"{scratch}/cli_hotspots"
    main(["job", "hotspots_slots", "--source", sf001, "--output", out])
    assert spark.read.parquet(out).count() == star_jobs.hotspots_slots(spark, sf001).count()
