"""Ranking operators: top-n per group and the k extremes of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows within each group by ``order_by`` (1, 2, 3, no gaps) and keep ranks <= n.

    The rank filter sits right on the window, so Spark plans a per-group limit
    (``WindowGroupLimit``) before the window sort. Callers pass a total order
    (a tie-breaker last) to keep the numbering deterministic.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def k_extremes(
    df: DataFrame,
    value: str,
    tie_breaker: str,
    k: int,
    ascending: bool,
    rank_col: str = "rank",
) -> DataFrame:
    """The k rows with the lowest (or highest) ``value``, ranked 1..k.

    Rows whose value is NULL take no place. Equal values order by
    ``tie_breaker`` ascending. Planned as a top-k (each partition keeps its
    best k before one small merge), never as a global sort of the table.
    """
    v = F.col(value).asc() if ascending else F.col(value).desc()
    order = [v, F.col(tie_breaker).asc()]
    top = df.filter(F.col(value).isNotNull()).orderBy(*order).limit(k)
    # At most k rows remain, so the ranking window is tiny.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
