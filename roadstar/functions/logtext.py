"""Column expressions that read fields out of free-text log lines by position.

A line is split at every single space, so a double space yields an empty token
and shifts the tokens after it; fields are taken by position all the same.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern a date-time must match before it is assembled: four-digit year,
# then two two-digit fields (day and month, in the order the caller names),
# then a 24-hour clock.
DATE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"


def tokens(line: Column) -> Column:
    """Array of tokens of a line split at every single space (empties kept)."""
    return F.split(line, " ", -1)


def token(toks: Column, i: int) -> Column:
    """0-based token i, null past the end of the line."""
    return F.get(toks, i)


def drop_last(s: Column, n: int) -> Column:
    """The text without its last n characters, whatever they are."""
    return F.left(s, F.greatest(F.length(s) - F.lit(n), F.lit(0)))


def text_after(line: Column, marker: str) -> Column:
    """Text after the first `marker`, up to a second one or the line end; null without it."""
    at = F.instr(line, marker)
    rest = F.substring(line, at + F.lit(len(marker)), F.length(line))
    return F.when(at > 0, F.substring_index(rest, marker, 1))


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_wall_clock(date_tok: Column, time_tok: Column, day_first: bool = True) -> Column:
    """TIMESTAMP_NTZ from 'yyyy-dd-MM' (or 'yyyy-MM-dd') and 'HH:mm:ss'; null if invalid.

    One regular expression checks the layout; the fields are then cut at fixed
    positions. Ranges are strict: a month above 12, a day the month lacks, or
    an hour above 23 gives null instead of rolling over.
    """
    text = F.concat_ws(" ", date_tok, time_tok)
    ok = date_tok.isNotNull() & time_tok.isNotNull() & text.rlike(DATE_TIME_PATTERN)
    first, second = _field(text, 6, 2), _field(text, 9, 2)
    day, month = (first, second) if day_first else (second, first)
    ts = F.try_make_timestamp_ntz(_field(text, 1, 4), month, day, _field(text, 12, 2), _field(text, 15, 2),
                                  _field(text, 18, 2))
    return F.when(ok, ts)
