"""Shared working folders for jobs that store intermediate tables or models.

Jobs that must write (checkpoints, stored partial results, saved models, stream state) put their
files under the cluster's shared checkpoint folder, the ``spark.checkpoint.dir`` setting of the
session. Only a local-mode session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set on the SparkContext if needed."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # getCheckpointDir returns a unique sub-folder of the configured one.
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # Local mode runs every task on this machine, so a folder of its own is shared by all of them.
        conf = tempfile.mkdtemp(prefix="sparkwright-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def fresh_folder(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """A new, unused folder path under ``parent`` (default: the shared checkpoint folder).

    Jobs write with overwrite only into folders made this way in the same run, so an existing path
    is never removed.
    """
    root = parent if parent is not None else checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
