"""Frequent items in one pass, from Spark's mergeable top-k sketch.

Each task keeps a sketch of bounded size, and only the sketches are merged,
never the rows. A sketch's estimate is never below the exact count and exceeds
it by at most ``error`` of all rows, however the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch that tracks m items errs by at most this share of the rows, over m.
SKETCH_ERROR = 2.625


def frequent_items(
    df: DataFrame,
    keys: Sequence[str],
    support: float,
    error: float,
    count_col: str = "count",
) -> DataFrame:
    """Items (distinct ``keys`` tuples) holding about ``support`` of all rows.

    Items with at least ``support`` are always returned, items below
    ``support - error`` never. Rows with a NULL key are not counted.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    items = df.select(*keys).dropna()
    # The sketch takes plain values only, so a tuple travels as text.
    texts = items.select(F.to_json(F.struct(*keys)).alias("item"))
    most, tracked = math.ceil(1 / (support - error)), math.ceil(SKETCH_ERROR / error)
    sketch = texts.agg(
        F.expr(f"approx_top_k(item, {most}, {max(most, tracked)})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    found = sketch.select("total", F.inline("top")).filter(F.col("count") >= F.lit(support) * F.col("total"))
    return found.select(F.from_json("item", items.schema).alias("key"), F.col("count").alias(count_col)).select("key.*", count_col)
