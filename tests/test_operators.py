"""Operators against brute-force versions on small rows the tests build (made up for the tests)."""

import datetime as dt
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from roadstar.functions.logtext import text_after
from roadstar.functions.timecols import cut_to_second, epoch_seconds
from roadstar.operators.components import grid_components
from roadstar.operators.dedup import keep_first_full_row
from roadstar.operators.gaps import max_consecutive_gap
from roadstar.operators.nearest import nearest_join
from roadstar.operators.parts import explode_slots
from roadstar.sources.inputs import read_accident_csv, read_zip_csv

EPOCH = dt.datetime(1970, 1, 1)


def _ts(s):
    return EPOCH + dt.timedelta(seconds=s)


def _brute_nearest(left, right, tolerance=None):
    out = []
    for lid, key, t in left:
        if key is None or t is None:
            continue
        cands = [(abs(t - rt), rid, rt) for rid, rkey, rt in right if rkey == key and rt is not None]
        if not cands:
            continue
        best = min(c[0] for c in cands)
        if tolerance is not None and best > tolerance:
            continue
        out.extend((lid, rid, best) for gap, rid, rt in cands if gap == best)
    return sorted(out)


def test_nearest_join_equals_all_pairs(spark):
    rng = random.Random(7)
    keys = ["A", "B", "C", None]
    # Times cluster in a few days so ties, exact hits and cross-day neighbours all occur.
    left = [(i, rng.choice(keys), rng.choice([None] + [rng.randrange(0, 4 * 86400, 600) for _ in range(20)]))
            for i in range(300)]
    right = [(100000 + j, rng.choice(keys), rng.randrange(0, 5 * 86400, 1800)) for j in range(60)]
    right += [(200000 + j, r[1], r[2]) for j, r in enumerate(right[:10])]  # observations sharing a time
    ldf = spark.createDataFrame([(i, k, _ts(t) if t is not None else None) for i, k, t in left],
                                "lid long, key string, lt timestamp_ntz")
    rdf = spark.createDataFrame([(i, k, _ts(t)) for i, k, t in right], "rid long, key string, rt timestamp_ntz")
    for bucket in (3600, 86400):
        got = nearest_join(ldf, rdf, "key", "lt", "rt", bucket_seconds=bucket) \
            .select("lid", "rid", "gap_seconds").collect()
        assert sorted(tuple(r) for r in got) == _brute_nearest(left, right)
    got = nearest_join(ldf, rdf, "key", "lt", "rt", tolerance=7200).select("lid", "rid", "gap_seconds").collect()
    assert sorted(tuple(r) for r in got) == _brute_nearest(left, right, tolerance=7200)
    first = nearest_join(ldf, rdf, "key", "lt", "rt", ties="first").groupBy("lid").count()
    assert first.where("count > 1").count() == 0


def test_keep_first_is_independent_of_order_and_partitioning(spark):
    rows = [("a", None, 2), ("a", "x", 1), ("a", "x", None), ("b", "y", 3), ("b", None, None), ("c", None, None)]
    df = spark.createDataFrame(rows, "k string, s string, i int")
    want = {("a", "x", 1), ("b", "y", 3), ("c", None, None)}
    for shuffled in (df, df.repartition(3), df.orderBy(F.rand(1))):
        assert {tuple(r) for r in keep_first_full_row(shuffled, ["k"]).collect()} == want


def test_slot_edges(spark):
    day = dt.datetime(2019, 3, 6)
    spans = [("a", day.replace(hour=6), day.replace(hour=9)),          # 06:00 only
             ("b", day.replace(hour=6), day.replace(hour=6)),          # none
             ("c", day.replace(hour=7), day.replace(hour=7)),          # 06:00
             ("d", day.replace(hour=8), day.replace(hour=7)),          # 06:00
             ("e", day.replace(hour=23, minute=30), day + dt.timedelta(days=1, minutes=30)),  # 21:00, 00:00
             ("f", None, day), ("g", day, None)]
    df = spark.createDataFrame(spans, "id string, s timestamp_ntz, e timestamp_ntz")
    got = defaultdict(list)
    for r in explode_slots(df, "s", "e").collect():
        got[r.id].append((r.time.hour, r.weight))
    assert dict(got) == {"a": [(6, 1.0)], "c": [(6, 1.0)], "d": [(6, 1.0)], "e": [(21, 0.5), (0, 0.5)]}


def test_epoch_and_cut_are_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 10, 2, 30, 0, 700000),)], "t timestamp_ntz")
    row = df.select(epoch_seconds(F.col("t")).alias("e"), cut_to_second(F.col("t")).alias("c")).first()
    assert row.e == 1552185000
    assert row.c == dt.datetime(2019, 3, 10, 2, 30, 0)


def _brute_components(cells):
    cells = set(cells)
    label = {}
    for c in sorted(cells):
        if c in label:
            continue
        stack, seen = [c], {c}
        while stack:
            x, y = stack.pop()
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    n = (x + dx, y + dy)
                    if n in cells and n not in seen:
                        seen.add(n)
                        stack.append(n)
        root = min(seen)
        for s in seen:
            label[s] = root
    return label


def test_grid_components_equal_flood_fill(spark):
    rng = random.Random(3)
    cells = {(rng.randrange(0, 30), rng.randrange(-40, -10)) for _ in range(250)}
    cells |= {(50 + i, 50 + i) for i in range(25)}  # a long diagonal chain
    df = spark.createDataFrame(sorted(cells), "cell_lat int, cell_lng int")
    got = {(r.cell_lat, r.cell_lng): (r.label_x, r.label_y) for r in grid_components(df).collect()}
    assert got == _brute_components(cells)


def test_max_consecutive_gap(spark):
    times = {"A": [0, 100, 86400 * 3, 86400 * 3 + 5], "B": [7], "C": [10, 10, 50]}
    rows = [(k, _ts(t)) for k, ts in times.items() for t in ts]
    got = {r.key: r.max_gap for r in max_consecutive_gap(
        spark.createDataFrame(rows, "key string, t timestamp_ntz"), "key", "t").collect()}
    assert got == {"A": 86400 * 3 - 100, "B": None, "C": 40}


def test_csv_readers_round_trip(spark, scratch):
    folder = f"{scratch}/csv"
    header = ("ID,Source,TMC,Severity,Start_Time,End_Time,Start_Lat,Start_Lng,End_Lat,End_Lng,Distance(mi),"
              "Description,Number,Street,Side,Zipcode,Airport_Code,Amenity,Bump,Crossing,Give_Way,Junction,No_Exit,"
              "Railway,Roundabout,Station,Stop,Traffic_Calming,Traffic_Signal,Turning_Loop,Sunrise_Sunset,"
              "Civil_Twilight,Nautical_Twilight,Astronomical_Twilight")
    row = ("A-1,Feed-M,201.0,2,2019-03-06 04:10:07.5,2019-03-06 07:00:00,39.7,-104.9,,,1.0,Crash on Main St,,"
           "Main St,R,01234,KDEN,False,False,True,False,False,False,False,False,False,False,False,True,False,"
           "Day,Day,Day,Day")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/mainDataMountain.csv", "w") as fh:
        fh.write(header + "\n" + row + "\n")
    with open(f"{folder}/geoDataMountain.csv", "w") as fh:
        fh.write("Zipcode,City,State,County,Country,Timezone\n01234,Denver,CO,Denver County,US,US/Mountain\n")
    acc = read_accident_csv(spark, {"Mountain": f"{folder}/mainDataMountain.csv"}).first()
    assert (acc.id, acc.zipcode, acc.severity, acc.start_time, acc.crossing, acc.region) == \
        ("A-1", "01234", 2, dt.datetime(2019, 3, 6, 4, 10, 7), True, "Mountain")
    inferred = read_accident_csv(spark, {"Mountain": f"{folder}/mainDataMountain.csv"}, infer_schema=True)
    assert inferred.schema == read_accident_csv(spark, {"Mountain": f"{folder}/mainDataMountain.csv"}).schema
    assert inferred.first().severity == 2
    geo = read_zip_csv(spark, {"Mountain": f"{folder}/geoDataMountain.csv"}).first()
    assert (geo.zipcode, geo.city, geo.county, geo.state, geo.region) == \
        ("01234", "Denver", "Denver County", "CO", "Mountain")


def test_nearest_join_with_one_hot_key(spark):
    """One key holds most rows, packed into one day, with many left rows on the same second."""
    rng = random.Random(11)
    day = 19000 * 86400
    left = [(i, "HOT", day + rng.choice([3600, 3600, 3600, rng.randrange(0, 86400)])) for i in range(1500)]
    left += [(5000 + i, "COLD", day + rng.randrange(-86400, 2 * 86400)) for i in range(100)]
    right = [(100000 + j, "HOT", day + rng.randrange(0, 86400, 60)) for j in range(400)]
    right += [(200000, "HOT", day + 3600 - 120), (200001, "HOT", day + 3600 + 120)]  # a tie around the hot second
    right += [(300000 + j, "COLD", day + rng.randrange(0, 86400, 900)) for j in range(5)]
    ldf = spark.createDataFrame([(i, k, _ts(t)) for i, k, t in left], "lid long, key string, lt timestamp_ntz")
    rdf = spark.createDataFrame([(i, k, _ts(t)) for i, k, t in right], "rid long, key string, rt timestamp_ntz")
    got = nearest_join(ldf, rdf, "key", "lt", "rt").select("lid", "rid", "gap_seconds").collect()
    assert sorted(tuple(r) for r in got) == _brute_nearest(left, right)


def test_surrogate_ids_survive_repartitioning(spark):
    from roadstar.plans.weather import weather_dimension
    # Made-up log lines in the layout the parser reads.
    base = ("OBS 2019-{d}-03 14:53:00.0 filed by unit at field station id X{s} readings follow - air "
            "temperature in degrees (F) {t}, dew point (F) 30.2, rel. humidity 55, wind (mph) 9, sky Condition: Fair")
    lines = [(base.format(d=f"{d:02d}", s=s, t=t),) for d in range(1, 29) for s in ("AAA", "BBB") for t in ("41", "41.0")]
    df = spark.createDataFrame(lines, "value string")
    one = {tuple(r) for r in weather_dimension(df).collect()}
    many = {tuple(r) for r in weather_dimension(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert one == many and len(one) == 28 * 2


def test_flags_are_compared_in_order_with_nulls_last_and_come_back_unchanged(spark):
    names = [f"f{i}" for i in range(33)]  # more than one number holds
    rows = [("a", *[None] * 33, 1), ("a", *[True] * 32, None, 2), ("a", *[True] * 33, 3), ("b", None, False, *[True] * 31, 4),
            ("b", True, None, *[False] * 31, 5), ("c", *[None] * 33, None)]
    df = spark.createDataFrame(rows, ", ".join(["k string", *[f"{n} boolean" for n in names], "i int"]))
    assert {tuple(r) for r in keep_first_full_row(df, ["k"]).collect()} == {rows[2], rows[4], rows[5]}
    held = keep_first_full_row(df, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert "isnull(f0" not in held


def test_text_after_a_marker_is_found_without_a_pattern(spark):
    lines = spark.createDataFrame([("a.b: x a.b: y",), ("a.b: ",), ("é a.b: é",), ("aXb: x",), (None,)], "line string")
    after = lines.select(text_after(F.col("line"), "a.b: ").alias("after"))
    assert [r.after for r in after.collect()] == ["x ", "", "é", None, None]
    assert "split(" not in after._jdf.queryExecution().optimizedPlan().toString()


def test_seconds_before_1970_round_down(spark):
    times = ["1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5", "0001-01-01 00:00:01.5", "2020-03-08 02:30:00.9"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    rows = df.select(epoch_seconds(F.col("t")).alias("e"), cut_to_second(F.col("t")).cast("string").alias("c")).collect()
    assert [r.e for r in rows] == [-1, 0, -62135596799, 1583634600]
    assert [r.c for r in rows] == [t.split(".")[0] for t in times]
