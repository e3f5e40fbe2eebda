"""Where jobs put the files they write: below the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor shares, so
stream checkpoints, sinks and intermediate tables written there survive the
loss of any one machine. Each job run takes a fresh sub-folder of its own and
never removes anything it did not create.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the setting is absent on a local master (tests, a laptop), a fresh
    folder is made and set; on a cluster an absent setting is an error, since a
    machine-local folder would be lost with its executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor shares")
    root = tempfile.mkdtemp(prefix="fleetlens-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/fleetlens/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))

