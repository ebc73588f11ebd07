"""Nearest reporting stations, repaired log lines and shifts of the accident rate on hand-worked and random rows."""

import datetime as dt
import itertools
import math

import numpy as np

from roadstar.plans.log_repair import repair_lines
from roadstar.plans.rate_shifts import rate_stretches, steady_stretches

NOON = dt.datetime(2020, 1, 1, 12)


def km_between(a, b):
    lat, lng, other_lat, other_lng = map(math.radians, (*a, *b))
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lng - lng) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_lines_with_extra_spaces_or_a_turned_date_are_read(spark):
    # Made-up log lines, some broken on purpose.
    def line(day="2019-25-03", clock="10:53:00.0", unit="unit", sky="Light  Rain "):
        return (f"OBS {day} {clock} filed by {unit} at field station id XABC readings follow - air temperature in degrees (F) 41.5, "
                f"dew point (F) 30.0, rel. humidity 60, wind (mph) 4, sky Condition: {sky}")
    time = dt.datetime(2019, 3, 25, 10, 53)
    broken = {line(unit="unit  "): "spaces", "  " + line(): "spaces", line(day="2019-03-25"): "date",
              " " + line(day="2019-03-25", unit=" unit"): "both"}
    others = [line(), line(day="2019-13-13"), line(clock="25:00:00.0"), line(sky=""), "OBS", "", None, line().replace("dew", "due"),
              " " + line(day="2019-31-02")]
    table = spark.createDataFrame([(v,) for v in [*broken, *others, *broken]], "value string")
    got = sorted(tuple(r) for r in repair_lines(table).collect())
    assert got == sorted([(v, repair, time, "XABC", 41.5, 60.0, "Light  Rain ") for v, repair in broken.items()] * 2)


def test_stretches_cost_least_of_all_ways_to_cut():
    rng = np.random.default_rng(6)
    for n in (2, 3, 5, 6, 10, 12):
        for _ in range(8):
            counts, days = rng.poisson(rng.choice([0, 3, 40], n)), rng.integers(28, 32, n)

            def cost(cuts):
                edges = [0, *cuts, n]
                sums = [(counts[a:b].sum(), days[a:b].sum()) for a, b in itertools.pairwise(edges)]
                return round(sum(-2 * a * math.log(a / d) for a, d in sums if a) + 4 * math.log(n) * len(cuts), 6)
            ways = [cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k)
                    if all(b - a >= 3 for a, b in itertools.pairwise([0, *cuts, n]))]
            want = min(ways, key=lambda cuts: (cost(cuts), len(cuts), cuts)) if ways else None
            assert steady_stretches(counts, days, 4) == ([] if want is None else list(itertools.pairwise([0, *want, n])))


def test_a_planted_shift_is_found_and_none_in_a_flat_series(spark):
    months = [dt.date(2018 + m // 12, m % 12 + 1, 1) for m in range(26)]
    rows = [("flat", m, 100) for m in months] + [(None, m, 20 if m < dt.date(2019, 1, 1) else 60) for m in months]
    rows += [("edge", months[0], 5), ("late", months[20], 500)]
    got = rate_stretches(spark.createDataFrame(rows, "state string, month date, accidents long"), 4)
    found = {(r.state, r.first_month): (r.last_month, r.accidents) for r in got.collect()}
    assert found[("flat", dt.date(2018, 2, 1))] == (dt.date(2020, 1, 1), 2400)
    assert found[(None, dt.date(2018, 2, 1))] == (dt.date(2018, 12, 1), 220) and found[(None, dt.date(2019, 1, 1))][1] == 780
    assert not any(state == "edge" for state, _ in found) and sum(n for (state, _), (_, n) in found.items() if state == "late") == 500
    assert rate_stretches(spark.createDataFrame(rows[:4], "state string, month date, accidents long"), 4).count() == 0
