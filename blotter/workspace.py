"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that write tables (curated reports, quarantines, streaming state) place
them under the folder the session names in ``spark.checkpoint.dir``, which on
a cluster is shared storage every executor can reach. Each run takes a fresh
sub-folder, so a run never replaces or removes what another run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoWorkspaceError(RuntimeError):
    """Raised when the session names no checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoWorkspaceError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/blotter/{job}/{uuid.uuid4().hex}"
