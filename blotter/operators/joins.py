"""Caller-chosen join strategies.

A strategy is one of Spark's join hints, applied to the dimension side of a
join. ``None`` or ``"none"`` lets Spark choose (by size statistics and, with
adaptive execution, by the sizes seen at run time).

===========================  ===================================
strategy                     physical join
===========================  ===================================
``broadcast``                ``BroadcastHashJoin``
``merge``                    ``SortMergeJoin``
``shuffle_hash``             ``ShuffledHashJoin``
``shuffle_replicate_nl``     ``CartesianProduct`` (nested loop)
===========================  ===================================

An unknown name raises :class:`ValueError` when the plan is built, before
anything runs; Spark itself would silently ignore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

JOIN_STRATEGIES: tuple[str, ...] = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")
NO_STRATEGY = "none"


def check_strategy(strategy: str | None) -> str | None:
    """Validate a strategy name; returns the hint to apply, or None."""
    if strategy is None or strategy == NO_STRATEGY:
        return None
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"unknown join strategy {strategy!r}; expected one of "
            f"{', '.join(JOIN_STRATEGIES)} or {NO_STRATEGY!r}"
        )
    return strategy


def with_strategy(dimension: DataFrame, strategy: str | None) -> DataFrame:
    """The dimension side carrying the requested join hint."""
    hint = check_strategy(strategy)
    return dimension if hint is None else dimension.hint(hint)
