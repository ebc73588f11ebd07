"""Weather log lines with extra spaces or the date in the other order, put right and read.

A field of a log line is known by its place, so one space too many makes every
later field wrong, and a date written year-month-day is no valid time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.logtext import drop_last, parse_wall_clock, text_after
from roadstar.plans.weather import CONDITION_MARKER, classify_lines
from roadstar.schemas import OBSERVATION_COLUMNS
from roadstar.sources.inputs import read_weather_log

# A sound line; each # stands for one or more characters other than spaces.
LINE_FORM = ("OBS # # filed by unit at field station id # readings follow - air temperature in degrees (F) # "
             "dew point (F) # rel. humidity # wind (mph) # sky Condition: ")
_SOUND = "^" + "([^ ]+)".join("\\Q" + piece + "\\E" for piece in LINE_FORM.split("#"))
_DATE = r"^(OBS \d{4})-(\d{2})-(\d{2}) "


def _time(line: Column, day_first: bool) -> Column:
    return parse_wall_clock(F.split_part(line, F.lit(" "), F.lit(2)), drop_last(F.split_part(line, F.lit(" "), F.lit(3)), 2), day_first)


def is_sound(line: Column) -> Column:
    """Whether a line has the fixed form, a valid time (year-day-month) and a condition."""
    return line.rlike(_SOUND) & _time(line, True).isNotNull() & (text_after(line, CONDITION_MARKER) != "")


def single_spaces(line: Column) -> Column:
    """The line without spaces in front and with single ones up to its condition, whose text stays as it is."""
    head = F.substring_index(line, CONDITION_MARKER, 1)
    return F.concat(F.ltrim(F.regexp_replace(head, " +", " ")), F.substr(line, F.length(head) + 1))


def day_before_month(line: Column) -> Column:
    """The line with its date as year-day-month, if it is valid only as year-month-day."""
    turned = F.regexp_replace(line, _DATE, "$1-$3-$2 ")
    return F.when(_time(line, True).isNull() & _time(line, False).isNotNull(), turned).otherwise(line)


def repair_lines(lines: DataFrame) -> DataFrame:
    """The observations of lines that become sound by fewer spaces, a turned date or both; repeats kept.

    `value` is the line as it was, `repair` what it needed. Sound lines and
    those beyond repair give no row.
    """
    def changed(name: str, line: Column) -> Column:
        return F.struct(F.lit(name).alias("repair"), line.alias("line"))
    value = F.col("value")
    tries = F.array(changed("spaces", single_spaces(value)), changed("date", day_before_month(value)),
                    changed("both", day_before_month(single_spaces(value))))
    broken = lines.where(~F.coalesce(is_sound(value), F.lit(False)))
    repaired = broken.select("value", F.explode(F.slice(F.filter(tries, lambda x: is_sound(x["line"])), 1, 1)).alias("fixed"))
    return classify_lines(repaired.select(F.col("fixed.line").alias("value"), F.col("value").alias("original"), "fixed.repair"),
                          keep=["original", "repair"]) \
        .where(F.col("reason").isNull()).select(F.col("original").alias("value"), "repair", *OBSERVATION_COLUMNS)


# Jobs over a source folder -------------------------------------------------

def weather_log_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations regained from log lines that are otherwise rejected or misread."""
    return repair_lines(read_weather_log(spark, source_dir))
