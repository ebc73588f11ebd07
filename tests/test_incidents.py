"""Hand-worked rows for pile-ups, concurrent accidents, reports of two feeds and the slot forecast."""

import datetime as dt
from roadstar.plans.stations import forecast_slots


def at(text):
    return dt.datetime.fromisoformat(text)


def test_forecast_learns_the_hour_and_beats_the_station_mean(spark):
    # Made up: one accident in every morning slot and three in every noon slot, twice as many at the second station.
    slots = [at("2019-12-20 00:00:00") + dt.timedelta(hours=3 * n) for n in range(160)]
    rows = [(name, slot, times * {9: 1, 12: 3}.get(slot.hour, 0)) for name, times in (("A", 1), ("B", 2)) for slot in slots]
    rows.append(("new", at("2020-01-01 00:00:00"), 1))
    panel = spark.createDataFrame(rows, "airport string, slot_start timestamp_ntz, accidents bigint")
    found = forecast_slots(panel, "2020-01-01 00:00:00").collect()
    assert len(found) == 2 * (160 - 96)
    assert all(abs(r.predicted - r.accidents) < 1e-9 for r in found)
