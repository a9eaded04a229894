"""Mixing sources to target weights.

The size of every source is summed, each source gets a target from its
weight, and the ratio of target to size is the source's repetition rate.
A document is then taken floor(rate) times, plus once more with a probability
equal to the rate's fraction, decided by a hash of it. So reruns agree,
and nothing but one small row per source is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """How much to take of each source: adds ``target`` to (source, source_size, weight).

    All sizes together are shared by weight. No target exceeds ``most`` times
    its source's size; the excess goes to the others by weight, until none is
    above. With the sources in order of limit per weight, those that reach
    their limit come first, and the level of the rest is the highest that any
    cut between the two gives.
    """
    limit = F.col("source_size") * most
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(everything)
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    leveled = sources.withColumn("level", (total - full) / open_weight)
    level = F.max("level").over(everything)
    return leveled.withColumn("target", F.least(limit.cast("double"), level * F.col("weight"))).drop("level")


def plan_copies(docs: DataFrame, size: Column, drawn_by: tuple[str, ...] = ("doc_id", "text"), source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 11) -> DataFrame:
    """Every row of ``docs`` with how often the mix takes it.

    Returns ``row`` (the document as a struct, so no column name can clash),
    ``size``, ``source_size``, ``target`` and ``copies``. Null sources form one
    source. A source whose documents are all empty has target 0 and is not
    taken. The draw depends on the columns ``drawn_by``: rows equal in all of
    them are taken equally often, rows that share only a null key are not.
    """
    draw = F.shiftrightunsigned(F.xxhash64(*drawn_by, F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), draw.alias("draw"), size.alias("size"))
    sizes = docs.select(F.col(source).alias("source"), size.alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(sizes, weights), most).withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    planned = rows.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    return planned.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a document once per copy taken."""
    planned = plan_copies(docs, size, **options).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
