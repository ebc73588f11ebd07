"""Deterministic surrogate keys.

A key is 60 bits of the MD5 of an unambiguous text encoding of the natural key,
plus one, so it is positive, independent of partitioning and row order, and the
same for the same natural key in every run. Facts can therefore compute their
dimension ids in place instead of joining back to the dimension tables.

Each field is written as `<length>:<text>` (or `N` for null) and fields are
joined with `|`, so ('a', null) and (null, 'a') never share an encoding.
Doubles are normalised first so that -0.0 and 0.0 encode alike, and times are
encoded as epoch seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.functions.timecols import epoch_seconds


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = epoch_seconds(c).cast("string")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = (c + F.lit(0.0)).cast("string")
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def key_text(fields: list[tuple[Column, T.DataType]]) -> Column:
    """The text encoding of a natural key."""
    return F.concat_ws("|", *[_field_text(c, t) for c, t in fields])


def surrogate_key(fields: list[tuple[Column, T.DataType]]) -> Column:
    """Positive 60-bit BIGINT key of the (column, type) pairs of a natural key."""
    digest = F.md5(key_text(fields))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") + F.lit(1)


def surrogate_key_of(df, columns: list[str]) -> Column:
    """surrogate_key over named columns of `df`, taking types from its schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return surrogate_key([(F.col(c), types[c]) for c in columns])
