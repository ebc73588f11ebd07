"""Hand-made accidents, gazetteer and log lines with exact expected facts at both grains.

The rows are made up for the test. They cover a day-first date, two
observations tied for one slot, duplicate log lines, readings marked missing,
a 40-day-away match, slot edges (exclusive end, zero-length and inverted
spans, midnight), null defaults, a copy in another region, and each way an
accident is lost (null street, unknown zip, station without weather, null
daylight).
"""

import datetime as dt

import pytest

from roadstar.plans import reports, star_jobs, warehouse
from roadstar.schemas import ACCIDENT_FIELDS, ACCIDENT_REPORT_SCHEMA, WEATHER_LOG_SCHEMA, ZIP_PLACES_SCHEMA

DAY = dt.date(2019, 3, 6)


def _line(date, time, airport, temperature, humidity, condition):
    return (f"On {date} {time}.0 the automatic station at the airport coded {airport} sent in this set "
            f"of readings: Temperature (F): {temperature}, Wind Chill (F): ~, Humidity (%): {humidity}, "
            f"Weather Condition: {condition}")


LINES = [
    _line("2019-06-03", "02:30:00", "KDEN", "30.0", "50.0", "Clear"),       # w1, day first: 6 March
    _line("2019-06-03", "03:30:00", "KDEN", "31.0", "55.0", "Light Snow"),  # w2, ties w1 for 03:00
    _line("2019-06-03", "06:10:00", "KDEN", "33.0", "60.0", "Snow"),        # w3
    _line("2019-06-03", "06:10:00", "KDEN", "33", "60", "Snow"),            # w4, w3 again as text
    _line("2019-06-03", "06:00:00", "KDEN", "~", "60.0", "Fog"),            # w5, missing temperature
    _line("2019-06-03", "08:00:00", "KDEN", "35.0", "~", "Fog"),            # w6, missing humidity
    _line("2019-25-01", "12:00:00", "KCEF", "-4.0", "40.0", "Overcast"),    # w7, 25 January
    "On 2019-06-03 05:00:00.0 too short",                                   # short
    _line("2019-06-25", "05:00:00", "KDEN", "30.0", "50.0", "Clear"),       # month 25: bad time
    _line("2019-06-03", "05:00:00", "KDEN", "30.0", "50.0", ""),            # empty condition
]


def _t(hh, mm, plus_days=0):
    return dt.datetime.combine(DAY, dt.time(hh, mm)) + dt.timedelta(days=plus_days)


def _accident(aid, start, end, severity, distance, street, zipcode, airport, crossing, roundabout, signal, sun,
              region="Mountain"):
    row = {n: None for n, _ in ACCIDENT_FIELDS}
    row.update(id=aid, severity=severity, start_time=start, end_time=end, distance_mi=distance, street=street,
               zipcode=zipcode, airport_code=airport, crossing=crossing, roundabout=roundabout,
               traffic_signal=signal, sunrise_sunset=sun, civil_twilight=sun)
    return tuple(row[n] for n, _ in ACCIDENT_FIELDS) + (region,)


F_, T_ = False, True
ACCIDENTS = [
    _accident("A-1", _t(4, 10), _t(7, 0), 2, 1.0, "Main St", "80202", "KDEN", F_, F_, F_, "Day"),
    _accident("A-1", _t(4, 10), _t(7, 0), 2, 1.0, "Main St", "80202", "KDEN", F_, F_, F_, "Day", "Pacific"),
    _accident("A-2", _t(6, 0), _t(9, 0), 3, 0.5, "Main St", "80202", "KDEN", F_, F_, F_, "Day"),
    _accident("A-3", _t(6, 0), _t(6, 0), 1, 0.25, "Main St", "80202", "KDEN", F_, F_, F_, "Day"),
    _accident("A-4", _t(8, 0), _t(7, 0), None, None, "Main St", "80202", "KDEN", None, None, None, "Day"),
    _accident("A-5", _t(7, 0), _t(7, 0), 4, 2.0, "Main St", "80202", "KDEN", F_, F_, F_, "Day"),
    _accident("A-6", _t(23, 30), _t(0, 30, 1), 2, 1.5, "Elm St", "01002", "KCEF", F_, T_, T_, "Night"),
    _accident("A-7", _t(7, 0), _t(7, 30), 1, 1.0, None, "80202", "KDEN", T_, F_, F_, "Day"),
    _accident("A-8", _t(7, 0), _t(7, 30), 1, 1.0, "Main St", "99999", "KDEN", F_, F_, F_, "Day"),
    _accident("A-9", _t(7, 0), _t(7, 30), 1, 1.0, "Main St", "80202", "KXXX", F_, F_, F_, "Day"),
    _accident("A-10", _t(7, 0), _t(7, 30), 1, 1.0, "Main St", "80202", "KDEN", F_, F_, F_, None),
]
ZIPS = [
    ("80202", "Denver", "Denver", "CO", "US", "US/Mountain", "Mountain"),
    ("80202", "Denver", "Denver", "CO", "US", "US/Mountain", "Pacific"),
    ("01002", "Amherst", "Hampshire", "MA", "US", "US/Eastern", "Eastern"),
]

W1 = (dt.datetime(2019, 3, 6, 2, 30), 30.0, "Clear")
W2 = (dt.datetime(2019, 3, 6, 3, 30), 31.0, "Light Snow")
W3 = (dt.datetime(2019, 3, 6, 6, 10), 33.0, "Snow")
W7 = (dt.datetime(2019, 1, 25, 12, 0), -4.0, "Overcast")

# (grain, time epoch second, street, observation, is_intersection, is_traffic_signal,
#  accidents, sum_severity, sum_distance, sum_weight)
EXPECTED = [
    ("slots", 1551841200, "Main St", W1, F_, F_, 1, 2, 1.0, 0.5),
    ("slots", 1551841200, "Main St", W2, F_, F_, 1, 2, 1.0, 0.5),
    ("slots", 1551852000, "Main St", W3, F_, F_, 4, 9, 3.5, 3.5),
    ("slots", 1551906000, "Elm St", W7, T_, T_, 1, 2, 1.5, 0.5),
    ("slots", 1551916800, "Elm St", W7, T_, T_, 1, 2, 1.5, 0.5),
    ("start", 1551845400, "Main St", W2, F_, F_, 1, 2, 1.0, 1.0),
    ("start", 1551852000, "Main St", W3, F_, F_, 2, 4, 0.75, 2.0),
    ("start", 1551855600, "Main St", W3, F_, F_, 1, 4, 2.0, 1.0),
    ("start", 1551859200, "Main St", W3, F_, F_, 1, 0, 0.0, 1.0),
    ("start", 1551915000, "Elm St", W7, T_, T_, 1, 2, 1.5, 1.0),
]


@pytest.fixture(scope="module")
def tiny(spark, scratch):
    folder = f"{scratch}/tiny"
    spark.createDataFrame(ACCIDENTS, ACCIDENT_REPORT_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/accident_reports.parquet")
    spark.createDataFrame(ZIPS, ZIP_PLACES_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/zip_places.parquet")
    spark.createDataFrame([(v,) for v in LINES], WEATHER_LOG_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/weather_log.parquet")
    return folder


def _epoch(ts):
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds())


@pytest.mark.parametrize("grain", ["slots", "start"])
def test_facts_match_hand_worked_expectation(spark, tiny, grain):
    fn = star_jobs.facts_slots if grain == "slots" else star_jobs.facts_start
    got = sorted(
        (_epoch(r.time), r.street, (r.weather_time, r.temperature, r.weather_condition), r.is_intersection,
         r.is_traffic_signal, r.accidents, r.sum_severity, round(r.sum_distance, 9), round(r.sum_weight, 9))
        for r in fn(spark, tiny).collect())
    want = sorted(e[1:] for e in EXPECTED if e[0] == grain)
    assert got == want


def test_hotspots_are_the_one_dense_cell(spark, tiny):
    rows = star_jobs.hotspots_slots(spark, tiny).collect()
    assert [(_epoch(r.time), r.accidents) for r in rows] == [(1551852000, 4)]
    assert star_jobs.hotspots_start(spark, tiny).count() == 0


@pytest.mark.parametrize("grain,times", [("slots", 4), ("start", 5)])
def test_dimension_sizes(spark, tiny, grain, times):
    counts = {r.table_name: r.row_count
              for r in warehouse.refresh_warehouse(spark, tiny, "tiny_wh", grain).collect()}
    assert counts == {"w_weather": 4, "w_place": 3, "w_sun": 3, "w_time": times,
                      "f_facts": sum(1 for e in EXPECTED if e[0] == grain)}
    rejects = {r.reason for r in spark.table("tiny_wh.weather_rejects").collect()}
    assert rejects == {"short", "bad_time", "no_condition"}


def test_lost_accidents_have_their_reason(spark, tiny):
    got = {r.id: r.reason for r in reports.lost_accidents_job(spark, tiny, grain="slots").collect()}
    assert got == {"A-3": "no_part", "A-7": "no_street", "A-8": "unknown_zip", "A-9": "no_weather",
                   "A-10": "no_daylight"}
    star_ids = {r.id for r in star_jobs.star_key_lookup(spark, tiny, grain="slots").collect()}
    assert not (star_ids & set(got))
    assert star_ids | set(got) == {f"A-{i}" for i in range(1, 11)}


def test_tolerance_and_first_tie(spark, tiny):
    first = star_jobs.nearest_weather_first_tie(spark, tiny).collect()
    per_part = {}
    for r in first:
        per_part.setdefault((r.id, r.time), []).append(r.weather_time)
    assert all(len(v) == 1 for v in per_part.values())
    assert per_part[("A-1", dt.datetime(2019, 3, 6, 3, 0))] == [W1[0]]
    close = star_jobs.nearest_weather_within_tolerance(spark, tiny, tolerance=3600).collect()
    assert {r.id for r in close} == {"A-1", "A-2", "A-3", "A-5", "A-8", "A-10", "A-7"}
    assert all(r.gap_seconds <= 3600 for r in close)
