"""Sketch estimates against exact counts, quantiles against their definition, and the classifier."""

import math

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from roadstar.plans import approx, classifier
from roadstar.plans.star import nearest_gaps, star_inputs
from roadstar.schemas import FACT_KEYS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_estimates_within_bounds(spark, folder):
    source = data_dir(folder)
    star = star_inputs(spark, source).star("slots")
    exact = star.groupBy(*FACT_KEYS).agg(F.count_distinct("id").alias("d"))
    est = approx.distinct_accidents_per_cell_approx(spark, source)
    joined = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in FACT_KEYS]).select("d", "distinct_accidents_est")
    rows = joined.collect()
    assert len(rows) == exact.count() == est.count()
    assert all(abs(r.distinct_accidents_est - r.d) <= 0.1 * r.d and r.distinct_accidents_est >= 1 for r in rows)

    daily = approx.distinct_accidents_daily_rollup_approx(spark, source)
    exact_daily = star.groupBy("zipcode", "street", F.to_date("time").alias("day")) \
        .agg(F.count_distinct("id").alias("d"))
    keys = ["zipcode", "street", "day"]
    pairs = exact_daily.join(daily, [exact_daily[k].eqNullSafe(daily[k]) for k in keys]).collect()
    assert len(pairs) == exact_daily.count() == daily.count()
    assert all(abs(r.distinct_accidents_est - r.d) <= 0.1 * r.d for r in pairs)


def test_gap_quantiles_are_valid(spark, sf001):
    si = star_inputs(spark, sf001)
    parts = si.parts("start")
    gaps = nearest_gaps(parts, si.weather_dim).join(parts.select("id", "time", "airport"), ["id", "time"])
    by_airport = {}
    for r in gaps.collect():
        by_airport.setdefault(r.airport, []).append(r.gap_seconds)
    for r in approx.nearest_gap_quantiles_approx(spark, sf001).collect():
        values = by_airport[r.airport]
        assert r.parts == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= math.floor((q - 0.01) * len(values))
            assert sum(x >= v for x in values) >= math.floor((1 - q - 0.01) * len(values))


def test_classifier_is_no_worse_than_the_majority_class(spark):
    source = data_dir("sf0.01")
    preds = classifier.severity_classifier(spark, source)
    n = preds.count()
    assert n > 0
    accuracy = preds.where(F.col("severity") == F.col("predicted_severity")).count() / n
    majority = preds.groupBy("severity").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority - 0.02


def test_classifier_finds_a_planted_signal(spark):
    # Made up: severity follows the weather alone, in equal shares.
    rows = spark.range(2000).select(
        F.col("id").cast("string").alias("id"), F.lit("2020-01-01 00:00:00").cast("timestamp_ntz").alias("time"),
        (F.col("id") % 4 + 1).cast("int").alias("severity"), F.lit(50.0).alias("temperature"), F.lit(None).cast("double").alias("humidity"),
        F.lit(False).alias("is_intersection"), F.lit(False).alias("is_traffic_signal"), F.lit(0.0).alias("distance"),
        F.element_at(F.array(*map(F.lit, ("Clear", "Rain", "Snow", "Fog"))), (F.col("id") % 4 + 1).cast("int")).alias("weather_condition"),
        F.lit("Day").alias("sunrise_sunset"), F.lit("Day").alias("civil_twilight"))
    features = classifier.feature_rows(rows)
    found = classifier.held_out_predictions(classifier.train(features), features)
    assert found.count() > 300
    assert found.where("severity = predicted_severity").count() == found.count()
