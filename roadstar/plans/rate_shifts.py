"""Months from which a state's accident rate lastingly rose or fell.

Accidents are counted per state and month; what follows sees one number a
month, so its size follows the calendar and not the reports. A state's months
are cut into stretches of a steady rate each, such that the stretches explain
the counts best and every further cut pays for itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.plans.accidents import accidents_for, zips_for

#: Months that a stretch holds at least.
MIN_MONTHS = 3


def steady_stretches(accidents: np.ndarray, days: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """(begin, end) of the stretches of least total cost, for counts of consecutive months and their days.

    A stretch of A accidents in D days costs -2 A ln(A / D), each cut `penalty`
    times the logarithm of the number of months. At equal cost the fewest cuts
    count, then the earliest.
    """
    n = len(accidents)
    if n < MIN_MONTHS:
        return []
    counted, lasted = (np.concatenate([[0], np.cumsum(values)]) for values in (accidents, days))
    # For each month: least cost and fewest cuts from it to the end, and where its stretch ends.
    best: list[tuple[float, int, int]] = [(math.inf, 0, n)] * n + [(0.0, -1, n)]
    for begin in range(n - MIN_MONTHS, -1, -1):
        for end in range(begin + MIN_MONTHS, n + 1):
            a, d = float(counted[end] - counted[begin]), float(lasted[end] - lasted[begin])
            cost = (-2 * a * math.log(a / d) if a else 0.0) + best[end][0] + (penalty * math.log(n) if end < n else 0.0)
            cuts, least = best[end][1] + 1, best[begin][0]
            # Sums of the same stretches in another order may differ in their last digits.
            equal = math.isclose(cost, least, rel_tol=1e-12, abs_tol=1e-9)
            if cuts < best[begin][1] if equal else cost < least:
                best[begin] = (cost, cuts, end)
    stretches, begin = [], 0
    while begin < n:
        stretches.append((begin, best[begin][2]))
        begin = best[begin][2]
    return stretches


def rate_stretches(monthly: DataFrame, penalty: float) -> DataFrame:
    """Stretches of a steady accident rate per state, from counts (state, month, accidents).

    The first and last month of all states together are left out, as they may
    be incomplete; months without a row count as empty. A null state is a state
    of its own. Fewer than three months in between give no rows.
    """
    whole = monthly.select(F.min("month").alias("opening"), F.max("month").alias("closing"))
    bounded = monthly.withColumn("opening", whole.select("opening").scalar()).withColumn("closing", whole.select("closing").scalar()) \
        .where("month > opening and month < closing")

    def stretches(counts: pd.DataFrame) -> pd.DataFrame:
        months = pd.period_range(counts["opening"].iloc[0], counts["closing"].iloc[0], freq="M")[1:-1]
        by_month = pd.Series(counts["accidents"].to_numpy(), pd.PeriodIndex(counts["month"], freq="M"))
        accidents, days = by_month.reindex(months, fill_value=0).to_numpy(), months.days_in_month.to_numpy()
        rows = [(counts["state"].iloc[0], months[begin].start_time.date(), months[end - 1].start_time.date(),
                 int(accidents[begin:end].sum()), float(accidents[begin:end].sum() / days[begin:end].sum()))
                for begin, end in steady_stretches(accidents, days, penalty)]
        return pd.DataFrame(rows, columns=["state", "first_month", "last_month", "accidents", "accidents_per_day"])

    return bounded.groupBy("state").applyInPandas(
        stretches, "state string, first_month date, last_month date, accidents bigint, accidents_per_day double")


# Jobs over a source folder -------------------------------------------------

def accident_rate_shifts(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS,
                         penalty: float = 4) -> DataFrame:
    """Stretches of months in which each state's accident rate was steady; a new one begins where it shifts."""
    accidents = accidents_for(spark, source_dir, regions).where("start_time is not null")
    monthly = accidents.join(zips_for(spark, source_dir).select("zipcode", "state"), "zipcode") \
        .groupBy("state", F.trunc("start_time", "month").alias("month")).agg(F.count(F.lit(1)).alias("accidents"))
    return rate_stretches(monthly, penalty)
