"""DuckDB statements that state what the main queries return, used to test them.

Each constant runs over views named accident_reports, zip_places and
weather_log (the raw inputs) and returns the same rows as the Spark query of
the same name. They are written the direct way on purpose: deduplication with
row_number, the nearest match by pairing every part with every observation of
its airport, so they stay independent of the Spark plans they check.
"""

from roadstar.schemas import ACCIDENT_COLUMNS, FACT_KEYS, ZIP_COLUMNS

_ACC_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ACCIDENT_COLUMNS if c != "id")
_ZIP_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ZIP_COLUMNS if c != "zipcode")
_REGION_RANK = ("CASE region WHEN 'Central' THEN 0 WHEN 'Eastern' THEN 1 "
                "WHEN 'Mountain' THEN 2 WHEN 'Pacific' THEN 3 ELSE 4 END")

# Building blocks, as common table expressions.
_ACCIDENT_READ = """
acc_read AS (
  SELECT * REPLACE (date_trunc('second', start_time) AS start_time,
                    date_trunc('second', end_time) AS end_time)
  FROM accident_reports {where}
),"""

_ACCIDENTS = _ACCIDENT_READ.format(where="") + f"""
acc AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_REGION_RANK}, {_ACC_ORDER}) AS _rn
    FROM acc_read) WHERE _rn = 1
),
proj AS (
  SELECT id, coalesce(severity, 0) AS severity, start_time, end_time,
         coalesce(distance_mi, 0.0) AS distance, street, zipcode, airport_code AS airport,
         (coalesce(crossing, false) OR coalesce(roundabout, false)) AS is_intersection,
         coalesce(traffic_signal, false) AS is_traffic_signal, sunrise_sunset, civil_twilight
  FROM acc
),
parts_start AS (
  SELECT id, start_time AS time, 1.0::DOUBLE AS weight, severity, distance, street, zipcode,
         airport, is_intersection, is_traffic_signal, sunrise_sunset, civil_twilight
  FROM proj WHERE start_time IS NOT NULL
),
slot_b AS (
  SELECT *, epoch(end_time)::BIGINT AS e,
         epoch(start_time)::BIGINT - (epoch(start_time)::BIGINT % 10800) AS b
  FROM proj WHERE start_time IS NOT NULL AND end_time IS NOT NULL
),
slot_g AS (
  SELECT *, generate_series(b, e - 1, 10800) AS gs FROM slot_b WHERE e > b
),
parts_slots AS (
  SELECT id, make_timestamp(g * 1000000) AS time, 1.0::DOUBLE / len(gs) AS weight, severity,
         distance, street, zipcode, airport, is_intersection, is_traffic_signal,
         sunrise_sunset, civil_twilight
  FROM (SELECT *, unnest(gs) AS g FROM slot_g)
)"""

_ZIPS = f"""
zd AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY {_REGION_RANK}, {_ZIP_ORDER}) AS _rn
    FROM zip_places) WHERE _rn = 1
),
place AS (
  SELECT DISTINCT a.street, z.city, z.county, z.state, a.zipcode
  FROM acc a JOIN zd z ON a.zipcode = z.zipcode
)"""

_WEATHER = r"""
wl AS (SELECT value, string_split(value, ' ') AS toks FROM weather_log),
wt AS (
  SELECT value, len(toks) AS n, toks[2] AS date_tok,
         CASE WHEN length(toks[3]) >= 2 THEN substr(toks[3], 1, length(toks[3]) - 2) ELSE '' END AS time_tok,
         toks[11] AS airport,
         CASE WHEN length(toks[20]) >= 1 THEN substr(toks[20], 1, length(toks[20]) - 1) ELSE '' END AS temp_tok,
         CASE WHEN length(toks[27]) >= 1 THEN substr(toks[27], 1, length(toks[27]) - 1) ELSE '' END AS hum_tok,
         CASE WHEN position('Condition: ' IN value) > 0 THEN split_part(value, 'Condition: ', 2) END AS cond
  FROM wl
),
wc AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_tok || ' ' || time_tok,
           '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_strptime(date_tok || ' ' || time_tok, '%Y-%d-%m %H:%M:%S') END AS ts
  FROM wt
),
wr AS (
  SELECT *, CASE WHEN n < 27 THEN 'short'
                 WHEN cond IS NULL OR cond = '' THEN 'no_condition'
                 WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM wc
),
wparsed AS (
  SELECT ts AS time, airport, TRY_CAST(temp_tok AS DOUBLE) AS temperature,
         TRY_CAST(hum_tok AS DOUBLE) AS humidity, cond AS weather_condition, temp_tok, hum_tok
  FROM wr WHERE reason IS NULL
),
wdim AS (
  SELECT DISTINCT time, airport, temperature, humidity, weather_condition
  FROM wparsed WHERE temp_tok <> '~' AND hum_tok <> '~'
)"""


def _match(parts: str) -> str:
    return f"""
pairs_{parts} AS (
  SELECT p.id, p.time, w.airport, w.time AS weather_time, w.temperature, w.humidity,
         w.weather_condition, abs(epoch(p.time)::BIGINT - epoch(w.time)::BIGINT) AS gap_seconds
  FROM {parts} p JOIN wdim w ON p.airport = w.airport
),
match_{parts} AS (
  SELECT * EXCLUDE (_mg) FROM (
    SELECT *, min(gap_seconds) OVER (PARTITION BY id, time) AS _mg FROM pairs_{parts})
  WHERE gap_seconds = _mg
),
star_{parts} AS (
  SELECT p.id, p.time, epoch(p.time)::BIGINT AS time_id, p.weight, p.severity, p.distance,
         p.street, p.zipcode, p.is_intersection, p.is_traffic_signal, p.sunrise_sunset,
         p.civil_twilight, m.airport, m.weather_time, m.temperature, m.humidity, m.weather_condition
  FROM {parts} p JOIN match_{parts} m ON p.id = m.id AND p.time = m.time
  WHERE p.sunrise_sunset IS NOT NULL AND p.civil_twilight IS NOT NULL
    AND EXISTS (SELECT 1 FROM place pl WHERE pl.street = p.street AND pl.zipcode = p.zipcode)
),
facts_{parts} AS (
  SELECT time, zipcode, street, sunrise_sunset, civil_twilight, airport, weather_time,
         temperature, humidity, weather_condition, is_intersection, is_traffic_signal,
         count(*) AS accidents, sum(severity)::BIGINT AS sum_severity,
         sum(distance) AS sum_distance, sum(weight) AS sum_weight
  FROM star_{parts}
  GROUP BY ALL
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"


_ALL = _with(_ACCIDENTS, _ZIPS, _WEATHER, _match("parts_start"), _match("parts_slots"))

ACCIDENT_DEDUP_SQL = _with(_ACCIDENTS) + "SELECT * FROM acc"
ZIP_DEDUP_SQL = _with(_ACCIDENTS, _ZIPS) + "SELECT * FROM zd"
ACCIDENT_PROJECTION_SQL = _with(_ACCIDENTS) + "SELECT * FROM proj"
START_PARTS_SQL = _with(_ACCIDENTS) + "SELECT * FROM parts_start"
SLOT_PARTS_SQL = _with(_ACCIDENTS) + "SELECT * FROM parts_slots"
PART_WEIGHTS_SQL = _with(_ACCIDENTS) + (
    "SELECT id, count(*)::INTEGER AS slots, 1.0::DOUBLE / count(*) AS weight FROM parts_slots GROUP BY id")
PART_COUNT_SQL = _with(_ACCIDENTS) + (
    "SELECT 'start' AS grain, count(*) AS parts FROM parts_start "
    "UNION ALL SELECT 'slots', count(*) FROM parts_slots")
WEATHER_LINE_PARSE_SQL = _with(_WEATHER) + (
    "SELECT time, airport, temperature, humidity, weather_condition FROM wparsed")
WEATHER_LINE_REJECTS_SQL = _with(_WEATHER) + "SELECT value, reason FROM wr WHERE reason IS NOT NULL"
WEATHER_COMPLETE_FILTER_SQL = _with(_WEATHER) + (
    "SELECT time, airport, temperature, humidity, weather_condition FROM wparsed "
    "WHERE temp_tok <> '~' AND hum_tok <> '~'")
WEATHER_DIMENSION_SQL = _with(_WEATHER) + "SELECT * FROM wdim"
PLACE_DIMENSION_SQL = _with(_ACCIDENTS, _ZIPS) + "SELECT * FROM place"
ZIP_GEOGRAPHY_JOIN_SQL = _with(_ACCIDENTS, _ZIPS) + (
    "SELECT a.id, a.zipcode, a.street, z.city, z.county, z.state FROM acc a JOIN zd z ON a.zipcode = z.zipcode")
TIME_DIMENSION_START_SQL = _with(_ACCIDENTS) + (
    "SELECT hour(time)::INTEGER AS hour, day(time)::INTEGER AS day, month(time)::INTEGER AS month, "
    "quarter(time)::INTEGER AS quarter, year(time)::INTEGER AS year, epoch(time)::BIGINT AS id "
    "FROM (SELECT DISTINCT time FROM parts_start)")
TIME_DIMENSION_SLOTS_SQL = TIME_DIMENSION_START_SQL.replace("FROM parts_start)", "FROM parts_slots)")
SUN_DIMENSION_SQL = _with(_ACCIDENTS) + (
    "SELECT DISTINCT sunrise_sunset, civil_twilight FROM parts_start")
NEAREST_WEATHER_MATCH_START_SQL = _ALL + "SELECT * FROM match_parts_start"
NEAREST_WEATHER_MATCH_SLOTS_SQL = _ALL + "SELECT * FROM match_parts_slots"
NEAREST_WEATHER_GAP_SQL = _ALL + (
    "SELECT id, time, min(gap_seconds) AS gap_seconds FROM pairs_parts_slots GROUP BY id, time")
NEAREST_WEATHER_FIRST_TIE_SQL = _ALL + (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id, time ORDER BY "
    "weather_time NULLS LAST, temperature NULLS LAST, humidity NULLS LAST, weather_condition NULLS LAST) AS _rn "
    "FROM match_parts_slots) WHERE _rn = 1")
NEAREST_WEATHER_WITHIN_TOLERANCE_SQL = _ALL + "SELECT * FROM match_parts_start WHERE gap_seconds <= 3600"
STAR_KEY_LOOKUP_SQL = _ALL + "SELECT * FROM star_parts_start"
FACTS_START_SQL = _ALL + "SELECT * FROM facts_parts_start"
FACTS_SLOTS_SQL = _ALL + "SELECT * FROM facts_parts_slots"
HOTSPOTS_SLOTS_SQL = _ALL + "SELECT * FROM facts_parts_slots WHERE accidents > 3"
HOTSPOTS_START_SQL = _ALL + "SELECT * FROM facts_parts_start WHERE accidents > 3"
ACCIDENTS_PER_HOUR_FACTS_SQL = _ALL + (
    "SELECT * EXCLUDE (sum_severity, sum_distance, sum_weight), accidents / 3.0 AS accidents_per_hour "
    "FROM facts_parts_slots")
HOTSPOT_PREVIEW_SQL = _ALL + (
    "SELECT row_number() OVER (ORDER BY accidents DESC, time NULLS LAST, zipcode NULLS LAST, "
    "street NULLS LAST, sunrise_sunset NULLS LAST, civil_twilight NULLS LAST, airport NULLS LAST, "
    "weather_time NULLS LAST, temperature NULLS LAST, humidity NULLS LAST, weather_condition NULLS LAST, "
    "is_intersection NULLS LAST, is_traffic_signal NULLS LAST)::INTEGER AS rank, * "
    "FROM facts_parts_slots WHERE accidents > 3 ORDER BY rank LIMIT 20")
ACCIDENTS_BY_WEATHER_CONDITION_SQL = _ALL + (
    "SELECT weather_condition, sum(accidents)::BIGINT AS accidents, sum(sum_severity)::BIGINT AS sum_severity, "
    "sum(sum_severity) / sum(accidents) AS avg_severity FROM facts_parts_start GROUP BY weather_condition")
ACCIDENTS_BY_HOUR_DAYLIGHT_SQL = _ALL + (
    "SELECT hour(time)::INTEGER AS hour, sunrise_sunset, sum(accidents)::BIGINT AS accidents, "
    "sum(sum_severity)::BIGINT AS sum_severity FROM facts_parts_start GROUP BY ALL")
MONTHLY_ACCIDENTS_BY_STATE_SQL = _ALL + (
    "SELECT p.state, year(f.time)::INTEGER AS year, month(f.time)::INTEGER AS month, "
    "sum(f.accidents)::BIGINT AS accidents, sum(f.sum_distance) AS sum_distance "
    "FROM facts_parts_start f JOIN place p ON f.street = p.street AND f.zipcode = p.zipcode GROUP BY ALL")
PLACE_ROLLUP_SQL = _ALL + (
    "SELECT (3 - grouping(p.state) - grouping(p.county) - grouping(p.city))::INTEGER AS level, "
    "p.state, p.county, p.city, sum(f.accidents)::BIGINT AS accidents "
    "FROM facts_parts_start f JOIN place p ON f.street = p.street AND f.zipcode = p.zipcode "
    "GROUP BY ROLLUP (p.state, p.county, p.city)")
FLAG_CUBE_SQL = _ALL + (
    "SELECT is_intersection, is_traffic_signal, sum(accidents)::BIGINT AS accidents, "
    "sum(sum_severity) / sum(accidents) AS avg_severity FROM facts_parts_start "
    "GROUP BY CUBE (is_intersection, is_traffic_signal)")
TOP_STREETS_SQL = _ALL + (
    "SELECT row_number() OVER (ORDER BY accidents DESC, street, zipcode)::INTEGER AS rank, * FROM ("
    "SELECT f.street, f.zipcode, any_value(p.city) AS city, any_value(p.state) AS state, "
    "sum(f.accidents)::BIGINT AS accidents "
    "FROM facts_parts_start f JOIN place p ON f.street = p.street AND f.zipcode = p.zipcode "
    "GROUP BY f.street, f.zipcode) ORDER BY rank LIMIT 10")
SEVERITY_BY_TEMPERATURE_BAND_SQL = _ALL + (
    "SELECT floor(temperature / 10) * 10 AS band_low, sum(accidents)::BIGINT AS accidents, "
    "sum(sum_severity) / sum(accidents) AS avg_severity FROM facts_parts_start GROUP BY ALL")
CONDITION_TEMPERATURE_FACTS_SQL = _ALL + (
    "SELECT weather_condition, count(*) AS accidents, avg(temperature) AS avg_temperature "
    "FROM star_parts_slots GROUP BY weather_condition")
HOTSPOT_RECURRENCE_SQL = _ALL + (
    "SELECT zipcode, street, count(DISTINCT time) AS hotspot_slots, max(accidents) AS max_accidents "
    "FROM facts_parts_slots WHERE accidents > 3 GROUP BY zipcode, street HAVING count(DISTINCT time) >= 2")
TIE_INFLATION_REPORT_SQL = _ALL + (
    "SELECT 'start' AS grain, count(*) AS matched_parts, sum(k) AS match_rows, "
    "count(*) FILTER (WHERE k > 1) AS tied_parts, max(k) AS max_ties "
    "FROM (SELECT id, time, count(*) AS k FROM match_parts_start GROUP BY id, time) "
    "UNION ALL SELECT 'slots', count(*), sum(k), count(*) FILTER (WHERE k > 1), max(k) "
    "FROM (SELECT id, time, count(*) AS k FROM match_parts_slots GROUP BY id, time)")
UNMATCHED_ZIPCODES_SQL = _with(_ACCIDENTS) + (
    "SELECT zipcode, count(*) AS accidents, regexp_full_match(zipcode, '\\d{5}-\\d{4}') AS is_zip4 "
    "FROM acc WHERE zipcode IS NOT NULL AND zipcode NOT IN (SELECT zipcode FROM zip_places "
    "WHERE zipcode IS NOT NULL) GROUP BY zipcode")
WEATHER_LOG_QUALITY_SQL = _with(_WEATHER) + (
    "SELECT o.outcome, coalesce(c.lines, 0) AS lines FROM (VALUES ('short'), ('no_condition'), "
    "('bad_time'), ('missing_reading'), ('complete')) o(outcome) LEFT JOIN ("
    "SELECT coalesce(reason, CASE WHEN temp_tok = '~' OR hum_tok = '~' THEN 'missing_reading' "
    "ELSE 'complete' END) AS outcome, count(*) AS lines FROM wr GROUP BY 1) c USING (outcome)")
CONFLICTING_OBSERVATIONS_SQL = _with(_WEATHER) + (
    "SELECT airport, time, count(*) AS observations, count(DISTINCT temperature) AS temperatures, "
    "count(DISTINCT humidity) AS humidities, count(DISTINCT weather_condition) AS conditions "
    "FROM wdim GROUP BY airport, time HAVING count(*) >= 2")
REGION_OVERLAP_REPORT_SQL = _with(_ACCIDENTS) + (
    "SELECT r.region, r.rows, r.distinct_ids, r.shared_ids, coalesce(k.kept, 0) AS kept_ids FROM ("
    "SELECT region, count(*) AS rows, count(DISTINCT id) AS distinct_ids, "
    "count(DISTINCT id) FILTER (WHERE id IN (SELECT id FROM acc_read GROUP BY id "
    "HAVING count(DISTINCT region) > 1)) AS shared_ids FROM acc_read GROUP BY region) r "
    "LEFT JOIN (SELECT region, count(*) AS kept FROM acc GROUP BY region) k USING (region)")
QUARTERLY_TREND_BY_STATE_SQL = _ALL + (
    ", q AS (SELECT p.state, year(f.time)::INTEGER AS year, quarter(f.time)::INTEGER AS quarter, "
    "sum(f.accidents)::BIGINT AS accidents FROM facts_parts_start f JOIN place p "
    "ON f.street = p.street AND f.zipcode = p.zipcode GROUP BY ALL) "
    "SELECT a.state, a.year, a.quarter, a.accidents, coalesce(b.accidents, 0) AS prev_accidents, "
    "a.accidents - coalesce(b.accidents, 0) AS change FROM q a LEFT JOIN q b "
    "ON a.state IS NOT DISTINCT FROM b.state AND a.year * 4 + a.quarter - 1 = b.year * 4 + b.quarter")

_ROW = "ROW(" + ", ".join(c for c in ACCIDENT_COLUMNS if c != "id") + ")"
_SLOT_OF_START = "make_timestamp((epoch(start_time)::BIGINT - epoch(start_time)::BIGINT % 10800) * 1000000)"

ACCIDENT_FILES_READ_SQL = _with(_ACCIDENTS) + "SELECT * FROM acc_read"
ZIP_FILES_READ_SQL = "SELECT * FROM zip_places"
WEATHER_LOG_READ_SQL = "SELECT * FROM weather_log"
DUPLICATE_CONFLICTS_SQL = _with(_ACCIDENTS) + (
    f"SELECT id, count(*) AS copies, count(DISTINCT {_ROW}) AS variants, "
    "list_sort(list_distinct(list(region))) AS regions FROM acc_read GROUP BY id "
    f"HAVING count(DISTINCT {_ROW}) >= 2")
LOST_ACCIDENTS_SQL = _ALL + (
    "SELECT p.id, CASE WHEN p.start_time IS NULL THEN 'no_part' WHEN p.street IS NULL THEN 'no_street' "
    "WHEN NOT EXISTS (SELECT 1 FROM place pl WHERE pl.street = p.street AND pl.zipcode = p.zipcode) "
    "THEN 'unknown_zip' WHEN p.sunrise_sunset IS NULL OR p.civil_twilight IS NULL THEN 'no_daylight' "
    "ELSE 'no_weather' END AS reason FROM proj p WHERE p.id NOT IN (SELECT id FROM star_parts_start)")
AIRPORT_WEATHER_COVERAGE_SQL = _ALL + (
    ", obs AS (SELECT airport, count(*) AS observations FROM wdim GROUP BY airport), "
    "sil AS (SELECT airport, max(gap)::BIGINT AS max_silence_seconds FROM (SELECT airport, "
    "epoch(t)::BIGINT - lag(epoch(t)::BIGINT) OVER (PARTITION BY airport ORDER BY t) AS gap "
    "FROM (SELECT DISTINCT airport, time AS t FROM wdim)) GROUP BY airport), "
    "used AS (SELECT airport, count(DISTINCT (id, time)) AS matched_parts, max(gap_seconds) AS max_match_seconds "
    "FROM match_parts_start GROUP BY airport) "
    "SELECT o.airport, o.observations, s.max_silence_seconds, coalesce(u.matched_parts, 0) AS matched_parts, "
    "u.max_match_seconds FROM obs o LEFT JOIN sil s USING (airport) LEFT JOIN used u USING (airport)")
WEIGHT_CONSERVATION_CHECK_SQL = _ALL + (
    "SELECT 'slots' AS grain, count(*) AS accidents, count(*) FILTER (WHERE abs(w - 1) > 1e-9) AS unbalanced, "
    "sum(w) AS part_weight, (SELECT sum(sum_weight) FROM facts_parts_slots) AS fact_weight "
    "FROM (SELECT id, sum(weight) AS w FROM parts_slots GROUP BY id)")


def _table_counts(grain: str) -> str:
    parts, facts = f"parts_{grain}", f"facts_parts_{grain}"
    return _ALL + (
        "SELECT 'w_place' AS table_name, count(*) AS row_count FROM place "
        f"UNION ALL SELECT 'w_time', count(DISTINCT time) FROM {parts} "
        f"UNION ALL SELECT 'w_sun', count(*) FROM (SELECT DISTINCT sunrise_sunset, civil_twilight FROM {parts}) "
        "UNION ALL SELECT 'w_weather', count(*) FROM wdim "
        f"UNION ALL SELECT 'f_facts', count(*) FROM {facts}")


WAREHOUSE_REFRESH_START_SQL = _table_counts("start")
WAREHOUSE_REFRESH_SLOTS_SQL = _table_counts("slots")
SURROGATE_KEY_CHECK_SQL = (
    "SELECT table_name, row_count AS rows, row_count AS distinct_ids, 0::BIGINT AS bad_ids FROM ("
    + WAREHOUSE_REFRESH_START_SQL + ")")
FACT_INTEGRITY_CHECK_SQL = _ALL + (
    "SELECT k AS key_column, (SELECT count(*) FROM facts_parts_start) AS fact_rows, 0::BIGINT AS unresolved "
    "FROM (VALUES ('time_id'), ('place_id'), ('sun_id'), ('weather_id')) v(k)")
STREAMING_SLOT_COUNTS_SQL = _with(_ACCIDENTS) + (
    f"SELECT airport_code, ws AS window_start, ws + INTERVAL 3 HOUR AS window_end, count(DISTINCT id) AS accidents "
    f"FROM (SELECT airport_code, id, {_SLOT_OF_START} AS ws FROM acc_read WHERE start_time IS NOT NULL) "
    "GROUP BY airport_code, ws")
STREAMING_HOTSPOT_ALERTS_SQL = _with(_ACCIDENTS) + (
    f"SELECT zipcode, street, ws AS slot_start, count(DISTINCT id) AS accidents FROM (SELECT zipcode, street, id, "
    f"{_SLOT_OF_START} AS ws FROM acc_read WHERE zipcode IS NOT NULL AND street IS NOT NULL "
    "AND start_time IS NOT NULL) GROUP BY zipcode, street, ws HAVING count(DISTINCT id) > 3")
INCREMENTAL_FACT_MERGE_SQL = FACTS_START_SQL
TIME_DIMENSION_LOAD_SQL = TIME_DIMENSION_START_SQL
HOTSPOT_SESSION_SQL = _with(
    _ACCIDENT_READ.format(where="WHERE region = 'Mountain'") + _ACCIDENTS[_ACCIDENTS.index("acc AS ("):],
    _ZIPS, _WEATHER, _match("parts_slots")) + "SELECT * FROM facts_parts_slots WHERE accidents > 3"
HOT_CELL_REGIONS_SQL = "WITH RECURSIVE " + _ACCIDENTS.strip("\n") + (
    ", cells AS (SELECT floor(start_lat * 100)::INTEGER AS cell_lat, floor(start_lng * 100)::INTEGER AS cell_lng, "
    "count(*) AS accidents FROM acc WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL "
    "GROUP BY 1, 2 HAVING count(*) >= 5), "
    "edges AS (SELECT a.cell_lat AS x, a.cell_lng AS y, b.cell_lat AS nx, b.cell_lng AS ny FROM cells a "
    "JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lng - b.cell_lng) <= 1), "
    "reach(x, y, rx, ry) AS (SELECT x, y, x, y FROM edges UNION "
    "SELECT r.x, r.y, e.nx, e.ny FROM reach r JOIN edges e ON r.rx = e.x AND r.ry = e.y), "
    "region AS (SELECT x, y, min({'a': rx, 'b': ry}) AS m FROM reach GROUP BY x, y), "
    "sized AS (SELECT m, count(*) AS region_cells FROM region GROUP BY m) "
    "SELECT c.cell_lat, c.cell_lng, c.accidents, r.m.a AS region_lat, r.m.b AS region_lng, s.region_cells "
    "FROM cells c JOIN region r ON c.cell_lat = r.x AND c.cell_lng = r.y JOIN sized s ON r.m = s.m")
STATION_SILENCE_ALERTS_SQL = _with(_ACCIDENTS, _WEATHER) + """,
pairs AS (
  SELECT airport, lag(time) OVER (PARTITION BY airport ORDER BY time) AS a, time AS b
  FROM (SELECT DISTINCT airport, time FROM wdim)
)
SELECT s.airport, a AS silence_start, b AS silence_end, (epoch(b) - epoch(a))::BIGINT AS silence_seconds,
       count(p.id) AS parts, max(least(epoch(p.time) - epoch(a), epoch(b) - epoch(p.time)))::BIGINT AS max_match_seconds
FROM pairs s LEFT JOIN parts_start p ON p.airport = s.airport AND p.time > a AND p.time < b
WHERE epoch(b) - epoch(a) > 10800 GROUP BY ALL"""
STATION_SLOT_PANEL_SQL = _with(_ACCIDENTS, _WEATHER) + """,
slots AS (
  SELECT airport, unnest(generate_series(time_bucket(INTERVAL 3 HOUR, min(time), TIMESTAMP '2000-01-01'), max(time),
                                         INTERVAL 3 HOUR)) AS slot_start
  FROM wdim GROUP BY airport
)
SELECT airport, slot_start,
       (SELECT count(*) FROM parts_start p WHERE p.airport = s.airport AND p.time >= slot_start
                                             AND p.time < slot_start + INTERVAL 3 HOUR) AS accidents,
       count(w.time) AS observations, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM slots s LEFT JOIN (SELECT *, time_bucket(INTERVAL 3 HOUR, time, TIMESTAMP '2000-01-01') AS slot_start FROM wdim) w
     USING (airport, slot_start)
GROUP BY ALL"""
HOTSPOT_WEATHER_LIFT_SQL = _ALL + """,
hot AS (SELECT weather_condition AS c, count(*) AS n FROM facts_parts_slots WHERE accidents > 3 GROUP BY ALL),
seen AS (SELECT weather_condition, count(*) AS observations FROM wdim GROUP BY ALL),
shares AS (
  SELECT weather_condition, coalesce(n, 0) AS hotspot_cells, observations,
         coalesce(n, 0) / (SELECT nullif(sum(n), 0) FROM hot) AS hotspot_share,
         observations / (SELECT count(*) FROM wdim) AS observation_share
  FROM seen LEFT JOIN hot ON c IS NOT DISTINCT FROM weather_condition
)
SELECT *, hotspot_share / observation_share AS lift FROM shares"""
PILEUP_INCIDENTS_SQL = _with(_ACCIDENTS) + """,
marked AS (
  SELECT zipcode, street, time, coalesce(epoch(time) - epoch(lag(time) OVER w) > 1800, true)::INT AS opens
  FROM parts_start WHERE zipcode IS NOT NULL AND street IS NOT NULL
  WINDOW w AS (PARTITION BY zipcode, street ORDER BY time)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY zipcode, street ORDER BY time ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT zipcode, street, min(time) AS first_time, max(time) AS last_time, count(*) AS accidents,
       count(DISTINCT epoch(time)::BIGINT // 10800) AS slots
FROM numbered GROUP BY zipcode, street, run HAVING count(*) > 3"""
PEAK_CONCURRENT_ACCIDENTS_SQL = _with(_ACCIDENTS, _ZIPS) + """,
spans AS (
  SELECT z.state, epoch(start_time)::BIGINT AS a, epoch(end_time)::BIGINT AS b
  FROM proj p JOIN zd z USING (zipcode) WHERE end_time > start_time
),
steps AS (
  SELECT state, t, sum(s) AS s FROM (SELECT state, a AS t, 1 AS s FROM spans UNION ALL SELECT state, b, -1 FROM spans)
  GROUP BY ALL
),
levels AS (
  SELECT state, t, sum(s) OVER w AS n, lead(t) OVER w - t AS seconds FROM steps WINDOW w AS (PARTITION BY state ORDER BY t)
),
peaks AS (SELECT *, max(n) OVER (PARTITION BY state) AS most FROM levels)
SELECT state, n::BIGINT AS peak_accidents, make_timestamp(min(t) * 1000000) AS peak_start,
       sum(seconds)::BIGINT AS peak_seconds
FROM peaks WHERE n = most GROUP BY ALL"""
CROSS_FEED_DUPLICATES_SQL = _with(_ACCIDENTS) + """,
pairs AS (
  SELECT a.id, b.id AS other_id, abs(epoch(a.start_time)::BIGINT - epoch(b.start_time)::BIGINT) AS seconds_apart,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.start_lat - a.start_lat) / 2), 2)
           + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * pow(sin(radians(b.start_lng - a.start_lng) / 2), 2))))
           AS km_apart
  FROM acc a JOIN acc b ON a.id < b.id AND a.source <> b.source
   AND b.start_time BETWEEN a.start_time - INTERVAL 600 SECOND AND a.start_time + INTERVAL 600 SECOND
)
SELECT * FROM pairs WHERE km_apart <= 1"""
PLACE_CONFORMANCE_SQL = _with(_ACCIDENTS, _ZIPS) + r""",
zipped AS (
  SELECT a.street, a.zipcode AS written, regexp_replace(trim(a.street, ' '), ' +', ' ', 'g') AS cleaned,
         coalesce(x.zipcode, y.zipcode) AS zipcode, (x.zipcode IS NULL)::INT AS regained
  FROM acc a LEFT JOIN zd x ON x.zipcode = a.zipcode
  LEFT JOIN zd y ON y.zipcode = left(a.zipcode, 5) AND regexp_full_match(a.zipcode, '\d{5}-\d{4}')
  WHERE a.street IS NOT NULL
),
counted AS (
  SELECT zipcode, lower(cleaned) AS place, cleaned, count(*) AS n FROM zipped WHERE zipcode IS NOT NULL GROUP BY ALL
),
named AS (
  SELECT *, row_number() OVER (PARTITION BY zipcode, place ORDER BY n DESC, cleaned) AS nth FROM counted
),
totals AS (
  SELECT zipcode, lower(cleaned) AS place, count(*) AS accidents, count(DISTINCT (street, written)) AS spellings,
         sum(regained)::BIGINT AS regained
  FROM zipped WHERE zipcode IS NOT NULL GROUP BY ALL
)
SELECT zipcode, cleaned AS street, city, county, state, accidents, spellings, regained
FROM totals JOIN (SELECT * FROM named WHERE nth = 1) USING (zipcode, place) JOIN zd USING (zipcode)"""

# Every second of a span weighs the same; observations of one time count as one.
ACCIDENT_SPAN_WEATHER_SQL = _with(_ACCIDENTS, _WEATHER) + """,
readings AS (
  SELECT *, lead(t) OVER (PARTITION BY airport ORDER BY t) AS until FROM (
    SELECT airport, epoch(time)::BIGINT AS t, avg(temperature) AS temperature, avg(humidity) AS humidity
    FROM wdim WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND airport IS NOT NULL GROUP BY ALL)
),
shared AS (
  SELECT p.id, r.temperature, r.humidity,
         least(coalesce(r.until, p.e), p.e) - greatest(r.t, p.s) AS seconds
  FROM (SELECT id, airport, epoch(start_time)::BIGINT AS s, epoch(end_time)::BIGINT AS e FROM proj WHERE start_time < end_time) p
  JOIN readings r ON p.airport = r.airport AND r.t < p.e AND coalesce(r.until, p.e) > p.s
)
SELECT id, sum(seconds)::BIGINT AS covered_seconds, sum(seconds * temperature) / sum(seconds) AS avg_temperature,
       sum(seconds * humidity) / sum(seconds) AS avg_humidity, min(temperature) AS min_temperature, count(*) AS observations
FROM shared GROUP BY id
"""

# All pairs of a wet and a later cold time in the day before an accident, without a warm time since the cold one.
FROST_AFTER_RAIN_ACCIDENTS_SQL = _with(_ACCIDENTS, _WEATHER) + """,
cold AS (
  SELECT p.id, p.time, p.airport, p.severity, c.time AS frost_time
  FROM parts_start p JOIN wdim c ON p.airport = c.airport AND c.temperature <= 32
       AND c.time <= p.time AND c.time >= p.time - INTERVAL 86400 SECOND
  WHERE NOT EXISTS (SELECT 1 FROM wdim x WHERE x.airport = p.airport AND x.temperature > 32
                    AND x.time BETWEEN c.time AND p.time)
)
SELECT c.id, c.time, c.airport, c.severity, max(w.time) AS wet_time, arg_min(c.frost_time, (-epoch(w.time), epoch(c.frost_time))) AS frost_time
FROM cold c JOIN wdim w ON w.airport = c.airport AND w.time < c.frost_time AND w.time >= c.time - INTERVAL 86400 SECOND
     AND (contains(lower(w.weather_condition), 'rain') OR contains(lower(w.weather_condition), 'drizzle'))
GROUP BY ALL
"""
NEAREST_REPORTING_STATION_SQL = _with(_ACCIDENTS, _WEATHER) + """,
placed AS (
  SELECT id, airport_code AS own, start_time, start_lat AS lat, start_lng AS lng FROM acc
  WHERE start_time IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
),
reporting AS (
  SELECT DISTINCT p.id, w.airport FROM placed p
  JOIN wdim w ON w.time BETWEEN p.start_time - INTERVAL 10800 SECOND AND p.start_time + INTERVAL 10800 SECOND
),
spots AS (SELECT DISTINCT own AS airport, lat, lng FROM placed WHERE own IS NOT NULL),
distances AS (
  SELECT p.id, p.start_time, r.airport, p.own, min(CASE WHEN r.airport = p.own THEN 0 ELSE
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - p.lng) / 2), 2)))) END) AS km
  FROM placed p JOIN reporting r ON r.id = p.id JOIN spots s ON s.airport = r.airport GROUP BY ALL
),
nearest AS (
  SELECT * FROM distances
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, (airport IS NOT DISTINCT FROM own) DESC, airport) = 1
)
SELECT n.id, n.airport, n.km, w.time AS weather_time, w.temperature, w.humidity, w.weather_condition,
       abs(epoch(w.time)::BIGINT - epoch(n.start_time)::BIGINT) AS gap_seconds
FROM nearest n JOIN wdim w ON w.airport = n.airport
QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY gap_seconds, w.time, w.temperature NULLS LAST,
                           w.humidity NULLS LAST, w.weather_condition NULLS LAST) = 1
"""
WEATHER_LOG_REPAIR_SQL = r"""
WITH lines AS (
  SELECT row_number() OVER () AS n, value, split_part(value, 'Condition: ', 1) AS head FROM weather_log
),
tries AS (
  SELECT n, value, value AS line, 0 AS spaces FROM lines
  UNION ALL SELECT n, value, ltrim(regexp_replace(head, ' +', ' ', 'g'), ' ') || substr(value, length(head) + 1), 1 FROM lines
),
fields AS (
  SELECT *, split_part(line, 'Condition: ', 2) AS weather_condition, regexp_extract(line,
    '^OBS ([^ ]+) ([^ ]+) filed by unit at field station id ([^ ]+) readings follow - air temperature in degrees \(F\) ([^ ]+) dew point \(F\) [^ ]+ rel\. humidity ([^ ]+) wind \(mph\) [^ ]+ sky Condition: ',
    ['day', 'clock', 'airport', 'temperature', 'humidity']) AS f
  FROM tries
),
timed AS (
  SELECT *, f.day || ' ' || left(f.clock, greatest(length(f.clock) - 2, 0)) AS written FROM fields
  WHERE f.day <> '' AND weather_condition <> ''
),
read AS (
  SELECT *, o.turned, CASE o.turned WHEN 0 THEN try_strptime(written, '%Y-%d-%m %H:%M:%S')
                                    ELSE try_strptime(written, '%Y-%m-%d %H:%M:%S') END AS time
  FROM timed, (VALUES (0), (1)) o(turned)
  WHERE regexp_full_match(written, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
),
first AS (SELECT * FROM read WHERE time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY n ORDER BY turned, spaces) = 1)
SELECT value, CASE WHEN turned + spaces = 2 THEN 'both' WHEN turned = 1 THEN 'date' ELSE 'spaces' END AS repair, time, f.airport AS airport,
       TRY_CAST(left(f.temperature, -1) AS DOUBLE) AS temperature, TRY_CAST(left(f.humidity, -1) AS DOUBLE) AS humidity, weather_condition
FROM first WHERE turned + spaces > 0
"""
LATE_WEATHER_FACT_MERGE_SQL = FACTS_START_SQL
WEATHER_RISK_RATIO_SQL = _with(_ACCIDENTS, _WEATHER) + """,
single AS (
  SELECT airport, epoch(time)::BIGINT AS since, trim(lower(weather_condition), ' ') AS weather_condition FROM wdim
  QUALIFY row_number() OVER (PARTITION BY airport, time ORDER BY temperature NULLS LAST, humidity NULLS LAST,
                             weather_condition NULLS LAST) = 1
),
spans AS (
  SELECT *, least(since + 10800, coalesce(lead(since) OVER (PARTITION BY airport ORDER BY since), since + 10800)) AS until FROM single
),
hours AS (SELECT *, unnest(generate_series(since - since % 3600, until - 1, 3600)) AS h FROM spans),
lasted AS (
  SELECT airport, h // 3600 % 24 AS hour, weather_condition, sum(least(until, h + 3600) - greatest(since, h)) AS seconds
  FROM hours GROUP BY ALL
),
hits AS (
  SELECT s.airport, hour(p.time) AS hour, s.weather_condition, count(*) AS accidents FROM parts_start p
  JOIN spans s ON s.airport = p.airport AND epoch(p.time) >= s.since AND epoch(p.time) < s.until GROUP BY ALL
),
shares AS (
  SELECT l.weather_condition, l.seconds, coalesce(h.accidents, 0) AS accidents,
         sum(coalesce(h.accidents, 0)) OVER w * l.seconds::DOUBLE / sum(l.seconds) OVER w AS expected
  FROM lasted l LEFT JOIN hits h USING (airport, hour, weather_condition) WINDOW w AS (PARTITION BY l.airport, l.hour)
)
SELECT weather_condition, sum(seconds)::BIGINT AS exposure_seconds, sum(accidents)::BIGINT AS accidents,
       sum(expected) AS expected_accidents, CASE WHEN sum(expected) > 0 THEN sum(accidents) / sum(expected) END AS ratio
FROM shares GROUP BY weather_condition
"""


def _start_facts(*regions: str) -> str:
    chosen = ", ".join(f"'{region}'" for region in regions)
    accidents = _ACCIDENT_READ.format(where=f"WHERE region IN ({chosen})") + _ACCIDENTS[_ACCIDENTS.index("acc AS ("):]
    return "(" + _with(accidents, _ZIPS, _WEATHER, _match("parts_start")) + "SELECT * FROM facts_parts_start)"


WAREHOUSE_VERSION_CHANGES_SQL = f"""
WITH older AS {_start_facts("Central", "Eastern", "Mountain")}, newer AS {_start_facts("Eastern", "Mountain", "Pacific")},
cells AS (
  SELECT {", ".join(FACT_KEYS)}, accidents AS old_accidents, NULL AS new_accidents, sum_severity AS old_severity, NULL AS new_severity FROM older
  UNION ALL SELECT {", ".join(FACT_KEYS)}, NULL, accidents, NULL, sum_severity FROM newer
)
SELECT {", ".join(FACT_KEYS)}, CASE WHEN max(old_accidents) IS NULL THEN 'added' WHEN max(new_accidents) IS NULL THEN 'removed' ELSE 'changed' END AS change,
       max(old_accidents) AS old_accidents, max(new_accidents) AS new_accidents, max(old_severity) AS old_severity, max(new_severity) AS new_severity
FROM cells GROUP BY {", ".join(FACT_KEYS)}
HAVING (max(old_accidents), max(old_severity)) IS DISTINCT FROM (max(new_accidents), max(new_severity))
"""
