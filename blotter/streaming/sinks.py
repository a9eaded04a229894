"""Exactly-once outputs for micro-batches.

``write_batch_once`` writes each attempt at a micro-batch into a folder of its
own, ``<root>/batch=<id>/attempt=<name>``. An attempt counts once Spark has
put its ``_SUCCESS`` marker there, and a batch with such an attempt is not
written again. Files that a stopped attempt left behind are never read, and
nothing is deleted or overwritten.

Readers then see:

* ``all_batches``   every row of every batch (an append-only table);
* ``latest_batch``  the rows of the newest batch (a table rewritten per batch);
* ``latest_values`` per key, the value from the newest batch that changed it
  (state changes written in ``update`` mode).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH, ATTEMPT = "batch", "attempt"


def _finished(spark: SparkSession, root: str, batch: str = "*") -> list[str]:
    """Folders of the attempts that ended well, for one batch or all."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{BATCH}={batch}/{ATTEMPT}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [marker.getPath().getParent().toString() for marker in fs.globStatus(pattern) or ()]


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` under ``root`` unless that batch is already written."""
    root = root.rstrip("/")
    if not _finished(df.sparkSession, root, str(batch_id)):
        df.write.parquet(f"{root}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}")


def _written(spark: SparkSession, root: str) -> DataFrame:
    root = root.rstrip("/")
    return spark.read.option("basePath", root).parquet(*_finished(spark, root)).drop(ATTEMPT)


def all_batches(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root).drop(BATCH)


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest written batch."""
    rows = _written(spark, root)
    newest = rows.agg(F.max(BATCH)).scalar()
    return rows.filter(F.col(BATCH) == newest).drop(BATCH)


def latest_values(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the newest batch that changed it (NULL keys included)."""
    rows = _written(spark, root)
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
