"""Numbered rows, 32-bit ids over two refreshes, distinct accidents over regions, and frequent combinations."""

import random
from collections import Counter
from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.plans import compact, regional, star_jobs, traits
from roadstar.plans.accidents import zips_for
from roadstar.plans.warehouse import TABLES_DDL, published_folders
from roadstar.operators.numbering import number_rows
from table_checks import data_dir, rows_of

IDS = ["time_id", "place_id", "sun_id", "weather_id"]


def test_numbers_follow_the_order_whatever_the_partitions(spark):
    rows = [(i % 97, None if i % 11 == 0 else f"v{i}") for i in range(1, 1000)]
    df = spark.createDataFrame(rows, "a int, b string").distinct()
    want = {r: i for i, r in enumerate(sorted(set(rows), key=lambda r: (r[0], r[1] is not None, r[1])), 5)}
    for parts in (1, 7):
        got = number_rows(df.repartition(parts), ["a", "b"], 5).collect()
        assert {(r.a, r.b): r.number for r in got} == want
    assert number_rows(df.limit(0), ["a", "b"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ids_stay_and_never_clash(spark, folder):
    source = data_dir(folder)
    database = f"compact_{folder.replace('.', '_')}"
    compact.compact_id_refresh(spark, source, database, first=("Central",), second=("Central", "Eastern")).count()
    first = {t: spark.read.schema(TABLES_DDL[t]).orc(published_folders(spark, database)[t]).toPandas()
             for t, _ in compact.DIMENSIONS.values()}
    facts = compact.compact_id_refresh(spark, source, database, first=(), second=REGIONS).toPandas()
    want = star_jobs.facts_slots(spark, source).toPandas()
    assert rows_of(facts.drop(columns=IDS)) == rows_of(want[[c for c in facts.columns if c not in IDS]])
    for (table, key), name in zip(compact.DIMENSIONS.values(), compact.DIMENSIONS):
        stored = spark.read.schema(TABLES_DDL[table]).orc(published_folders(spark, database)[table]).toPandas()
        assert stored["id"].is_unique and stored["id"].min() == 1 and stored["id"].max() == len(stored)
        ids = {repr(k): i for *k, i in stored[[*key.values(), "id"]].astype(str).values.tolist()}
        assert len(ids) == len(stored)
        for *k, i in first[table][[*key.values(), "id"]].astype(str).values.tolist():
            assert ids[repr(k)] == i
        pairs = facts[[*key, f"{name}_id"]].astype(str).drop_duplicates()
        assert len(pairs) == facts[f"{name}_id"].nunique() == len(pairs[list(key)].drop_duplicates())


def test_the_same_refreshes_give_the_same_ids_in_any_row_order(spark, sf001):
    from roadstar.sources.inputs import read_accident_reports, read_weather_log
    found = []
    for database, parts in (("compact_a", 1), ("compact_b", 5)):
        for regions in (("Mountain",), ("Mountain", "Pacific")):
            compact.refresh_compact(read_accident_reports(spark, sf001, regions).repartition(parts), zips_for(spark, sf001),
                                    read_weather_log(spark, sf001).repartition(parts), database)
        found.append(rows_of(compact.compact_facts(spark, database).toPandas()))
    assert found[0] == found[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_accidents_add_up_over_regions_and_repeated_loads(spark, folder):
    source, database = data_dir(folder), f"regional_{folder.replace('.', '_')}"
    got = regional.regional_append_distinct_counts(spark, source, database).collect()
    star = reduce(lambda a, b: a.union(b), [star_jobs.star_key_lookup(spark, source, [r], "slots").select("id", "time", "zipcode")
                                            for r in REGIONS])
    exact = star.join(zips_for(spark, source), "zipcode").groupBy("state", F.year("time").alias("year"), F.month("time").alias("month")) \
        .agg(F.count_distinct("id").alias("n"))
    want = {(r.state, r.year, r.month): r.n for r in exact.collect()}
    assert {(r.state, r.year, r.month) for r in got} == set(want)
    off = sorted(abs(r.distinct_accidents_est / want[r.state, r.year, r.month] - 1) for r in got)
    assert off[-1] <= 0.1 and off[int(len(off) * 0.99) - 1] <= 0.05
    # The same cells again, with their columns in another order: they are matched by name and change nothing.
    table = spark.table(f"{database}.{regional.REGIONAL_FACTS}")
    rows = table.count()
    again = spark.createDataFrame(table.where("region = 'Central'").collect(), table.schema)
    regional.append_region(again.select(*reversed(again.columns)), database)
    after = spark.table(f"{database}.{regional.REGIONAL_FACTS}")
    assert after.count() == rows + again.count()
    assert sorted(map(repr, regional.monthly_distinct_accidents(after).collect())) == sorted(map(repr, got))


def test_frequent_combinations_equal_a_plain_count(spark):
    rng = random.Random(14)
    baskets = [sorted({rng.choice("aaabbcdefg") for _ in range(rng.randrange(6))}) for _ in range(400)]
    count = Counter(c for b in baskets for n in range(1, len(b) + 1) for c in combinations(b, n))
    rows = spark.createDataFrame([(b,) for b in baskets], "traits array<string>")
    for percent in (2, 7.25, 100):
        want = {c: n for c, n in count.items() if 100 * n >= percent * 400}
        got = {tuple(r.traits): r for r in traits.frequent_combinations(rows, "traits", percent).collect()}
        assert {c: r.n for c, r in got.items()} == want
        for c, r in got.items():
            chance = reduce(lambda a, item: a * count[item,] / 400, c, 1.0)
            assert abs(r.share - r.n / 400) < 1e-12 and abs(r.lift - r.share / chance) < 1e-9
    assert traits.frequent_combinations(rows.limit(0), "traits", 2).count() == 0


def test_traits_of_accidents(spark, sf001):
    got = traits.frequent_accident_traits(spark, sf001, min_percent=5).collect()
    combinations_found = {tuple(r.traits) for r in got}
    assert all(list(c) == sorted(set(c)) for c in combinations_found)
    assert all(part in combinations_found for c in combinations_found for part in combinations(c, len(c) - 1) if part)
    assert any("weather=" in item for c in combinations_found for item in c)
