"""From the free-text weather log to the weather dimension.

A well-formed line, split at single spaces, has the date (year-day-month) at
token 1, the time with two trailing characters at token 2, the station at
token 10, the temperature with one trailing character at token 19 and the
relative humidity with one trailing character at token 26. The condition is
the text after 'Condition: '. A missing reading is written '~'.

Lines that cannot be parsed are not fatal: `classify_lines` tags each line
with the first reason it fails, and the rejected lines are a side output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.functions.keys import surrogate_key
from roadstar.functions.logtext import drop_last, parse_wall_clock, text_after, token, tokens
from roadstar.schemas import OBSERVATION_COLUMNS
from roadstar.sources.inputs import read_weather_log

# Token positions of the fields of a log line, 0-based.
DATE_TOKEN = 1
TIME_TOKEN = 2
AIRPORT_TOKEN = 10
TEMPERATURE_TOKEN = 19
HUMIDITY_TOKEN = 26
MIN_TOKENS = 27
CONDITION_MARKER = "Condition: "
MISSING = "~"

# Outcomes of a log line, in the order they are tested.
REJECT_REASONS = ("short", "no_condition", "bad_time")
OUTCOMES = REJECT_REASONS + ("missing_reading", "complete")


def _once(c):
    """Evaluate `c` once per row in a one-row generator.

    Filters on its output cannot be pushed below a generator, so the
    expression is never copied into a pushed-down predicate and re-evaluated.
    """
    return F.explode(F.array(c))


def classify_lines(lines: DataFrame, day_first: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Every line with its parsed fields, raw reading tokens, `reason` (null when parsed) and the columns to `keep`."""
    with_toks = lines.select("value", *keep, _once(tokens(F.col("value"))).alias("_toks"))
    toks = F.col("_toks")
    fields = F.struct(
        parse_wall_clock(token(toks, DATE_TOKEN), drop_last(token(toks, TIME_TOKEN), 2), day_first).alias("time"),
        token(toks, AIRPORT_TOKEN).alias("airport"),
        drop_last(token(toks, TEMPERATURE_TOKEN), 1).alias("temperature_text"),
        drop_last(token(toks, HUMIDITY_TOKEN), 1).alias("humidity_text"),
        text_after(F.col("value"), CONDITION_MARKER).alias("weather_condition"),
        F.size(toks).alias("_n"),
    )
    parsed = with_toks.select("value", *keep, F.inline(F.array(fields)))
    reason = (
        F.when(F.col("_n") < MIN_TOKENS, F.lit("short"))
        .when(F.col("weather_condition").isNull() | (F.col("weather_condition") == ""), F.lit("no_condition"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
    )
    return parsed.select(
        "value", "time", "airport", "temperature_text", "humidity_text",
        F.col("temperature_text").try_cast(T.DoubleType()).alias("temperature"),
        F.col("humidity_text").try_cast(T.DoubleType()).alias("humidity"),
        "weather_condition", reason.alias("reason"), *keep,
    )


def parse_lines(lines: DataFrame, day_first: bool = True) -> DataFrame:
    """Typed observations of the lines that parse; repeats kept. Non-numeric readings are null."""
    return classify_lines(lines, day_first).where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def rejected_lines(lines: DataFrame, day_first: bool = True) -> DataFrame:
    """The lines that do not parse, unchanged, with the first reason they fail."""
    return classify_lines(lines, day_first).where(F.col("reason").isNotNull()).select("value", "reason")


def _complete(classified: DataFrame) -> DataFrame:
    return classified.where(
        F.col("reason").isNull()
        & (F.col("temperature_text") != F.lit(MISSING))
        & (F.col("humidity_text") != F.lit(MISSING))
    )


def complete_observations(lines: DataFrame, day_first: bool = True) -> DataFrame:
    """Parsed observations whose temperature and humidity tokens are both not '~'.

    Another non-numeric reading (such as 'M') keeps the row with a null reading.
    """
    return _complete(classify_lines(lines, day_first)).select(*OBSERVATION_COLUMNS)


def observation_key(time: str = "time", airport: str = "airport", temperature: str = "temperature",
                    humidity: str = "humidity", condition: str = "weather_condition"):
    """Surrogate id of an observation, from its five natural values (named columns)."""
    return surrogate_key([
        (F.col(time), T.TimestampNTZType()),
        (F.col(airport), T.StringType()),
        (F.col(temperature), T.DoubleType()),
        (F.col(humidity), T.DoubleType()),
        (F.col(condition), T.StringType()),
    ])


def weather_dimension(lines: DataFrame, day_first: bool = True) -> DataFrame:
    """Every distinct complete observation with a surrogate id.

    Readings are cast before the distinct, so '41' and '41.0' are one
    observation; condition text compares exactly.
    """
    obs = complete_observations(lines, day_first).distinct()
    return obs.withColumn("id", observation_key())


def line_outcomes(lines: DataFrame, day_first: bool = True) -> DataFrame:
    """Number of lines per outcome: each reject reason, 'missing_reading' and 'complete'."""
    classified = classify_lines(lines, day_first)
    outcome = F.coalesce(
        F.col("reason"),
        F.when((F.col("temperature_text") == MISSING) | (F.col("humidity_text") == MISSING),
               F.lit("missing_reading")),
        F.lit("complete"),
    )
    counts = classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
    spark = lines.sparkSession
    all_outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return all_outcomes.join(counts, "outcome", "left") \
        .select("outcome", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def conflicting_observations(dim: DataFrame) -> DataFrame:
    """(airport, time) pairs holding two or more distinct observations, with how they differ."""
    return dim.groupBy("airport", "time").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("temperature").alias("temperatures"),
        F.count_distinct("humidity").alias("humidities"),
        F.count_distinct("weather_condition").alias("conditions"),
    ).where(F.col("observations") >= 2)


# Jobs over a source folder -------------------------------------------------

def weather_log_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather log as lines of text."""
    return read_weather_log(spark, source_dir)


def weather_line_parse(spark: SparkSession, source_dir: str, day_first: bool = True) -> DataFrame:
    """Typed observations of every well-formed log line."""
    return parse_lines(read_weather_log(spark, source_dir), day_first=day_first)


def weather_line_rejects(spark: SparkSession, source_dir: str, day_first: bool = True) -> DataFrame:
    """Log lines that cannot be parsed, with the first reason."""
    return rejected_lines(read_weather_log(spark, source_dir), day_first=day_first)


def weather_complete_filter(spark: SparkSession, source_dir: str, day_first: bool = True) -> DataFrame:
    """Parsed observations without a '~' reading."""
    return complete_observations(read_weather_log(spark, source_dir), day_first=day_first)


def weather_dimension_job(spark: SparkSession, source_dir: str, day_first: bool = True) -> DataFrame:
    """The weather dimension: distinct complete observations with ids."""
    return weather_dimension(read_weather_log(spark, source_dir), day_first=day_first)


def weather_log_quality(spark: SparkSession, source_dir: str, day_first: bool = True) -> DataFrame:
    """What happens to the log's lines: kept, dropped for a missing reading, or rejected and why."""
    return line_outcomes(read_weather_log(spark, source_dir), day_first=day_first)


def conflicting_observations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations reporting two or more different observations at the same time."""
    return conflicting_observations(weather_dimension(read_weather_log(spark, source_dir)))
