"""Declared schemas of the raw inputs and of the stored warehouse tables.

Inputs are always read with these schemas, never inferred, so an empty shard
or an all-null column still has the right type and zip codes keep their
leading zeros.
"""

from pyspark.sql import types as T

# Accident reports, in file order. The flag columns are road features near the
# accident; the four daylight columns are 'Day' or 'Night' by four definitions.
ACCIDENT_FIELDS = [
    ("id", T.StringType()),
    ("source", T.StringType()),
    ("tmc", T.DoubleType()),
    ("severity", T.IntegerType()),
    ("start_time", T.TimestampNTZType()),
    ("end_time", T.TimestampNTZType()),
    ("start_lat", T.DoubleType()),
    ("start_lng", T.DoubleType()),
    ("end_lat", T.DoubleType()),
    ("end_lng", T.DoubleType()),
    ("distance_mi", T.DoubleType()),
    ("description", T.StringType()),
    ("number", T.DoubleType()),
    ("street", T.StringType()),
    ("side", T.StringType()),
    ("zipcode", T.StringType()),
    ("airport_code", T.StringType()),
    ("amenity", T.BooleanType()),
    ("bump", T.BooleanType()),
    ("crossing", T.BooleanType()),
    ("give_way", T.BooleanType()),
    ("junction", T.BooleanType()),
    ("no_exit", T.BooleanType()),
    ("railway", T.BooleanType()),
    ("roundabout", T.BooleanType()),
    ("station", T.BooleanType()),
    ("stop", T.BooleanType()),
    ("traffic_calming", T.BooleanType()),
    ("traffic_signal", T.BooleanType()),
    ("turning_loop", T.BooleanType()),
    ("sunrise_sunset", T.StringType()),
    ("civil_twilight", T.StringType()),
    ("nautical_twilight", T.StringType()),
    ("astronomical_twilight", T.StringType()),
]
ACCIDENT_REPORT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in ACCIDENT_FIELDS]
    + [T.StructField("region", T.StringType(), True)]
)
ACCIDENT_COLUMNS = [n for n, _ in ACCIDENT_FIELDS]

# Column names of the raw regional accident CSV files, in file order; they map
# one to one onto ACCIDENT_FIELDS.
ACCIDENT_CSV_HEADER = [
    "ID", "Source", "TMC", "Severity", "Start_Time", "End_Time", "Start_Lat",
    "Start_Lng", "End_Lat", "End_Lng", "Distance(mi)", "Description", "Number",
    "Street", "Side", "Zipcode", "Airport_Code", "Amenity", "Bump", "Crossing",
    "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout", "Station", "Stop",
    "Traffic_Calming", "Traffic_Signal", "Turning_Loop", "Sunrise_Sunset",
    "Civil_Twilight", "Nautical_Twilight", "Astronomical_Twilight",
]

# Zip-code gazetteer: every column is text.
ZIP_COLUMNS = ["zipcode", "city", "county", "state", "country", "timezone"]
ZIP_PLACES_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ZIP_COLUMNS]
    + [T.StructField("region", T.StringType(), True)]
)
# Header names of the raw regional gazetteer CSV files.
ZIP_CSV_HEADER = ["Zipcode", "City", "County", "State", "Country", "Timezone"]

WEATHER_LOG_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

# Columns shared by start parts and slot parts.
PART_COLUMNS = [
    "id", "time", "weight", "severity", "distance", "street", "zipcode", "airport",
    "is_intersection", "is_traffic_signal", "sunrise_sunset", "civil_twilight",
]

OBSERVATION_COLUMNS = ["time", "airport", "temperature", "humidity", "weather_condition"]

# Grouping keys of a fact cell, by natural values.
FACT_KEYS = [
    "time", "zipcode", "street", "sunrise_sunset", "civil_twilight", "airport",
    "weather_time", "temperature", "humidity", "weather_condition",
    "is_intersection", "is_traffic_signal",
]
FACT_MEASURES = ["accidents", "sum_severity", "sum_distance", "sum_weight"]

# Stored warehouse tables, in column order.
WAREHOUSE_DDL = {
    "w_place": "street STRING, city STRING, county STRING, state STRING, "
               "zipcode STRING, id BIGINT",
    "w_time": "hour INT, day INT, month INT, quarter INT, year INT, id BIGINT",
    "w_sun": "sunrise_sunset STRING, civil_twilight STRING, id BIGINT",
    "w_weather": "time TIMESTAMP_NTZ, airport STRING, temperature DOUBLE, "
                 "humidity DOUBLE, weather_condition STRING, id BIGINT",
    "f_facts": "is_intersection BOOLEAN, is_traffic_signal BOOLEAN, time_id BIGINT, "
               "place_id BIGINT, sun_id BIGINT, weather_id BIGINT, "
               "accidents_per_three_hour DOUBLE, sum_severity DOUBLE, "
               "sum_distance DOUBLE, sum_parts_accidents DOUBLE, id BIGINT",
}
WAREHOUSE_TABLES = ["w_place", "w_time", "w_sun", "w_weather", "f_facts"]

# The slot-grain warehouse with 32-bit ids.
COMPACT_DDL = {
    "c_time": "time TIMESTAMP_NTZ, hour INT, day INT, month INT, quarter INT, year INT, id INT",
    "c_place": "street STRING, city STRING, county STRING, state STRING, zipcode STRING, id INT",
    "c_sun": "sunrise_sunset STRING, civil_twilight STRING, id INT",
    "c_weather": "time TIMESTAMP_NTZ, airport STRING, temperature DOUBLE, humidity DOUBLE, weather_condition STRING, id INT",
    "c_facts": "time_id INT, place_id INT, sun_id INT, weather_id INT, is_intersection BOOLEAN, is_traffic_signal BOOLEAN, "
               "accidents BIGINT, sum_severity BIGINT, sum_distance DOUBLE, sum_weight DOUBLE",
}
