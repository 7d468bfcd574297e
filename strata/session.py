"""Session-level helpers: where iterative jobs cut lineage and write scratch data.

Iterative operators checkpoint their state every round so that a lost executor
only costs the current round and the logical plan never grows. The folder is
the one the session names in ``spark.checkpoint.dir`` (a shared filesystem on a
cluster); it is read from the session, never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, registering it with the context.

    The folder is ``spark.checkpoint.dir`` (or one already set on the
    context). A single-machine session (``local`` master) without one gets a
    fresh temporary folder; on a cluster the setting is required, because a
    machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; iterative jobs write their state there")
        current = tempfile.mkdtemp(prefix="strata-checkpoints-")
        sc.setCheckpointDir(current)
        return sc.getCheckpointDir().rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    Jobs that must write tables (stored graphs, document collections, CSV
    exports) get a new folder per call, so nothing earlier is overwritten.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
