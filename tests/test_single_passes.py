"""Costly inputs are computed once, however often a job uses them."""

import datetime as dt

from pyspark.sql import functions as F

from roadstar.functions.timecols import epoch_seconds
from roadstar.operators.nearest import count_nearest, nearest_join, nearest_seconds
from roadstar.plans import accidents, classifier, compact, regional, reports, star, star_jobs


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_facts_deduplicate_accidents_once(spark, sf001):
    assert plan_of(star_jobs.facts_slots(spark, sf001)).count("Aggregate [id#") == 1


def test_more_asked_seconds_than_left_rows_change_nothing(spark):
    noon = dt.datetime(2020, 1, 1, 12)
    left = spark.createDataFrame([("X", noon)], "airport string, time timestamp_ntz")
    asked = spark.createDataFrame([("X", noon), ("X", noon), ("X", noon + dt.timedelta(hours=5)), ("Y", noon), (None, None)], left.schema)
    right = spark.createDataFrame([("X", noon + dt.timedelta(minutes=m)) for m in (-9, 9, 300)], "airport string, seen timestamp_ntz")
    want = nearest_join(left, right, "airport", "time", "seen").collect()
    assert len(want) == 2
    assert sorted(nearest_join(left, right, "airport", "time", "seen", asked=asked).collect()) == sorted(want)


def test_rows_that_share_a_second_are_joined_last(spark):
    noon = dt.datetime(2020, 1, 1, 12)
    left = spark.createDataFrame([("X", noon + dt.timedelta(seconds=s)) for s in range(5)] + [("Y", noon)], "airport string, time timestamp_ntz")
    right = spark.createDataFrame([("X", noon, n) for n in range(7)] + [("X", noon + dt.timedelta(seconds=2), 7)], "airport string, seen timestamp_ntz, n int")
    matched = nearest_join(left, right, "airport", "time", "seen")
    last_join = next(line for line in plan_of(matched).splitlines() if "Join " in line)
    assert "match_t" in last_join
    want = {(r.airport, r.time): r["count"] for r in matched.groupBy("airport", "time").count().collect()}
    assert list(want.values()).count(8) == 1
    counted = count_nearest(left, right, "airport", "time", "seen")
    assert {(r.airport, r.time): r.matches for r in counted.collect()} == want


def test_quarters_are_summed_up_once(spark, sf001):
    assert plan_of(reports.quarterly_trend_by_state(spark, sf001)).count("Aggregate [id#") == 1


def test_totals_are_the_facts_summed_up_over_the_weather(spark, sf001):
    inputs = star.star_inputs(spark, sf001)
    for grain in ("start", "slots"):
        facts, totals = (df.groupBy("airport", "time").agg(F.sum("accidents"), F.sum("sum_severity"), F.round(F.sum("sum_weight"), 6)).collect()
                         for df in (inputs.facts(grain), inputs.totals(grain)))
        assert facts and sorted(facts) == sorted(totals)


def test_a_second_refresh_computes_dimension_rows_once(spark):
    stored = spark.createDataFrame([("a", 1), (None, 2), ("gone", 3)], "name string, id int")
    computed = spark.sparkContext.accumulator(0)

    def noted(rows):
        for row in rows:
            computed.add(1)
            yield row
    rows = spark.createDataFrame(spark.createDataFrame([("c",), ("a",), (None,), ("b",)], "name string").rdd.mapPartitions(noted), "name string")
    got = compact.numbered_dimension(rows, stored, ["name"]).collect()
    assert sorted((r.id, r.name) for r in got) == [(1, "a"), (2, None), (3, "gone"), (4, "b"), (5, "c")]
    assert computed.value == 4


def test_regions_share_one_parsed_log(spark, sf001, monkeypatch):
    plans, cells = [], regional.region_cells

    def noted(reports, zips, weather_dim, region):
        plans.append(plan_of(weather_dim))
        return cells(reports, zips, weather_dim, region)
    monkeypatch.setattr(regional, "region_cells", noted)
    regional.regional_append_distinct_counts(spark, sf001, "regional_once", ["Central", "Pacific"]).collect()
    assert len(plans) == 2 and not any("Relation" in plan for plan in plans)


def test_the_classifier_computes_its_rows_once(spark, sf001):
    assert "Relation" not in plan_of(classifier.severity_classifier(spark, sf001))


def test_neighbours_before_and_after_are_found_in_one_order(spark):
    left = spark.createDataFrame([("X", t) for t in (0, 50, 100, 86_400, 300_000)], "key string, t long")
    right = spark.createDataFrame([("X", 100), ("X", 0), ("X", 172_800)], "key string, rt long")
    found = nearest_seconds(left, right)
    assert plan_of(found).count("Window [") == 2
    assert sorted((r.t, r.match_t, r.gap) for r in found.collect()) == [
        (0, 0, 0), (50, 0, 50), (50, 100, 50), (100, 100, 0), (86_400, 100, 86_300), (300_000, 172_800, 127_200)]


def test_seconds_of_parts_are_those_of_their_times(spark, odd):
    projected = accidents.projected_for(spark, odd)
    for grain in accidents.GRAINS:
        parts = accidents.make_parts(projected, grain).select("airport", epoch_seconds(F.col("time")).alias("time"))
        seconds = accidents.part_seconds(projected, grain)
        assert seconds.where("time is not null").exceptAll(parts).isEmpty() and parts.exceptAll(seconds).isEmpty()
