"""Months in which an area's reports moved to a lasting new level."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import signed_int

SHORTEST_RUN = 12
#: What each further run costs, in units of the month-to-month variance times ln(months).
RUN_PENALTY = 4.0


def level_runs(series: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where each run of the best split of ``series`` starts.

    The best split has the least squared distance to its runs' means, plus a
    penalty for each run after the first that grows with the noise between
    successive months. On ties fewer runs win, then earlier breaks.
    """
    n = len(series)
    if n < 2 * shortest:
        return [0]
    centred = series - series.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    penalty = RUN_PENALTY * np.mean(np.diff(series) ** 2) / 2 * np.log(n)
    slack = 1e-9 * (squares[-1] + 1)  # rounding; real differences are larger

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    # rest[s]: least spread of the months from s on, split into the current number of runs.
    rest = np.full(n + 1, np.inf)
    for start in range(n - shortest + 1):
        rest[start] = spread(start, np.array([n]))[0]
    best, chosen, breaks = rest[0], [0], []
    for runs in range(2, n // shortest + 1):
        longer, after = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for start in range(n - runs * shortest + 1):
            ends = np.arange(start + shortest, n - (runs - 1) * shortest + 1)
            cost = spread(start, ends) + rest[ends]
            after[start] = ends[np.argmax(cost <= cost.min() + slack)]
            longer[start] = cost.min()
        rest = longer
        breaks.append(after)
        if rest[0] + penalty * (runs - 1) < best - slack:
            best, chosen = rest[0] + penalty * (runs - 1), [0]
            for after in reversed(breaks):
                chosen.append(int(after[chosen[-1]]))
    return chosen


def level_shifts_by_area(curated: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Runs of months over which each area's reports kept one level.

    Columns area, from_month, to_month (first days of months), reports and
    mean_reports (per month). All areas cover the months from the first to the
    last with any report; months without one count zero. Rows without a
    readable area or report date are left out; repeated rows count each.
    """
    month = (F.year("date_rptd") * 12 + F.month("date_rptd") - 1).alias("at")
    counts = curated.select(signed_int("area").alias("area"), month).dropna().groupBy("area", "at").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = counts.checkpoint()  # a row per area and month, read twice below
    first, last = counts.agg(F.min("at"), F.max("at")).first()

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(last - first + 1, np.int64)
        series[rows["at"] - first] = rows["n"]
        starts = level_runs(series, shortest)
        totals = np.add.reduceat(series, starts)
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({"area": rows["area"].iloc[0], "reports": totals,
                             "from_month": [_first_day(first + start) for start in starts],
                             "to_month": [_first_day(first + end - 1) for end in ends],
                             "mean_reports": totals / np.subtract(ends, starts)})

    return counts.groupBy("area").applyInPandas(
        split, "area int, from_month date, to_month date, reports bigint, mean_reports double"
    )


def _first_day(at: int) -> date:
    return date(at // 12, at % 12 + 1, 1)
