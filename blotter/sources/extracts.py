"""Merging the report extracts by column position.

The extracts were exported by different systems over the years, so their
header names may drift; the row layout is what stays fixed. They are therefore
merged by position (``UNION ALL``), keeping every row and the first extract's
names, after checking that every position carries the same name and type.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class ExtractLayoutError(ValueError):
    """Raised when two extracts differ at some column position."""


@dataclass(frozen=True)
class PositionCheck:
    position: int
    early_name: str | None
    late_name: str | None
    early_type: str | None
    late_type: str | None

    @property
    def same(self) -> bool:
        return (
            self.early_name is not None
            and self.early_name == self.late_name
            and self.early_type == self.late_type
        )


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("early_name", T.StringType(), True),
        T.StructField("late_name", T.StringType(), True),
        T.StructField("early_type", T.StringType(), True),
        T.StructField("late_type", T.StringType(), True),
        T.StructField("same", T.BooleanType(), False),
    ]
)


def compare_layouts(early: T.StructType, late: T.StructType) -> list[PositionCheck]:
    """Position-by-position comparison of two schemas (names compared exactly)."""
    width = max(len(early.fields), len(late.fields))

    def at(schema: T.StructType, i: int) -> tuple[str | None, str | None]:
        if i < len(schema.fields):
            f = schema.fields[i]
            return f.name, f.dataType.simpleString()
        return None, None

    checks = []
    for i in range(width):
        en, et = at(early, i)
        ln, lt = at(late, i)
        checks.append(PositionCheck(i, en, ln, et, lt))
    return checks


def layout_report(spark: SparkSession, early: DataFrame, late: DataFrame) -> DataFrame:
    """The comparison as a table: one row per column position.

    Only schemas are read; no data is scanned.
    """
    rows = [
        (c.position, c.early_name, c.late_name, c.early_type, c.late_type, c.same)
        for c in compare_layouts(early.schema, late.schema)
    ]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def check_layouts(*extracts: DataFrame) -> None:
    """Raise :class:`ExtractLayoutError` unless all extracts line up by position."""
    first = extracts[0].schema
    for other in extracts[1:]:
        bad = [c for c in compare_layouts(first, other.schema) if not c.same]
        if bad:
            detail = ", ".join(
                f"{c.position}: {c.early_name}/{c.early_type} vs {c.late_name}/{c.late_type}"
                for c in bad
            )
            raise ExtractLayoutError(f"extracts differ at positions {detail}")


def union_by_position(*extracts: DataFrame, check: bool = True) -> DataFrame:
    """``UNION ALL`` by position: every row kept, the first extract's names.

    With ``check`` (the default) the layouts are verified first and a
    difference stops the merge with :class:`ExtractLayoutError`.
    """
    if check:
        check_layouts(*extracts)
    return reduce(DataFrame.union, extracts)
