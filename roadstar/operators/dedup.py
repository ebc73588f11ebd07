"""Deterministic deduplication.

`keep_first` keeps one row per key: the row that sorts first by a given order
(nulls last in every column). It is written as an aggregate, `min` over a struct
of the ordering and the row, rather than as `row_number()` over a window:
the aggregate runs a partial (map-side) step, so a key that holds a large share
of the rows is reduced inside every input task before the shuffle instead of
landing whole in one window partition. The choice depends only on values, never
on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAGS_IN_A_NUMBER = 31  # two bits each


def nulls_last(c: Column) -> list[Column]:
    """Ordering terms that sort `c` ascending with nulls after every value."""
    return [c.isNull(), c]


def rank_of(c: Column, order: Sequence[str]) -> Column:
    """Position of `c` in a fixed list of values; values not listed sort after them."""
    expr = F.lit(len(order))
    for i, v in reversed(list(enumerate(order))):
        expr = F.when(c == F.lit(v), F.lit(i)).otherwise(expr)
    return expr


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct `keys`: the row whose `order` terms are smallest.

    `order` is a list of column expressions compared left to right; use
    `nulls_last` to place nulls last. Ties on every term leave rows that are
    equal on the order; include all columns in `order` for a full decision.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = [t.alias(f"_o{i}") for i, t in enumerate(order)]
    packed = F.struct(*ordering, *[F.col(c).alias(c) for c in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def keep_first_full_row(df: DataFrame, keys: Sequence[str], lead: Sequence[Column] = ()) -> DataFrame:
    """keep_first ordered by `lead` terms, then by every other column in table order, nulls last.

    The ordering struct already holds every column's value, so the kept row
    is read back from it rather than carried a second time. Neighbouring
    boolean columns are held as one number, which keeps sorted and shuffled
    rows narrow.
    """
    rest = [c for c in df.columns if c not in keys]
    types = dict(df.dtypes)
    terms = [t.alias(f"_l{i}") for i, t in enumerate(lead)]
    values = {}
    for i, run in enumerate(_runs_of_flags(rest, types)):
        if types[run[0]] == "boolean":
            terms.append(_flags_number(run).alias(f"_v{i}"))
            values.update({c: _flag_of(F.col(f"_best._v{i}"), len(run) - 1 - at) for at, c in enumerate(run)})
        else:
            terms.extend([F.col(run[0]).isNull().alias(f"_n{i}"), F.col(run[0]).alias(f"_v{i}")])
            values[run[0]] = F.col(f"_best._v{i}")
    best = df.groupBy(*keys).agg(F.min(F.struct(*terms)).alias("_best"))
    return best.select(*keys, *[value.alias(c) for c, value in values.items()]).select(*df.columns)


def _runs_of_flags(columns: Sequence[str], types: dict[str, str]) -> list[list[str]]:
    """The columns in order, with up to `FLAGS_IN_A_NUMBER` neighbouring boolean ones together and all others alone."""
    runs: list[list[str]] = []
    for c in columns:
        if types[c] == "boolean" and runs and types[runs[-1][0]] == "boolean" and len(runs[-1]) < FLAGS_IN_A_NUMBER:
            runs[-1].append(c)
        else:
            runs.append([c])
    return runs


def _flags_number(flags: Sequence[str]) -> Column:
    """Flags as two bits each, 0 (false), 1 (true) or 2 (null), of a number that sorts as they do, nulls last."""
    number = F.lit(0).cast("long")
    for c in flags:
        number = number * F.lit(4) + F.coalesce(F.col(c).cast("int"), F.lit(2))
    return number


def _flag_of(number: Column, place: int) -> Column:
    bits = F.shiftright(number, 2 * place).bitwiseAND(F.lit(3))
    return F.when(bits < 2, bits == 1)
