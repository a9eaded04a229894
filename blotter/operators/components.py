"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """Each linked value's component: ``member`` and ``root`` (the component's smallest value).

    Links (``a``, ``b``) are pulled to the smallest neighbour of either end, in
    turn for the larger and the smaller neighbours, until nothing changes. Each
    step is written below ``folder``, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    step, seen = 0, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        links.write.parquet(f"{folder}/links-{step}")
        links = spark.read.parquet(f"{folder}/links-{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("member"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        seen, step = state, step + 1
        # Larger neighbours move to the smallest neighbour.
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        pulled = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        # Then each node and its smaller neighbours do.
        pulled = pulled.where("a <> b").distinct()
        least = pulled.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = pulled.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.where("a <> b").union(least).distinct()
