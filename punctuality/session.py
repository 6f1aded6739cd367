"""Session settings and the shared work folder.

Jobs that store tables (history snapshots, the journal, exports, stream
checkpoints) write under the folder the cluster names in
spark.checkpoint.dir, which every executor can reach. Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session; a local session without one
    gets a fresh private folder, any other session must name one."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="punctuality-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
