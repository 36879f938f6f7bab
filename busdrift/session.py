"""Where jobs keep the tables they write.

Output folders live under the shared folder named by the session's
``spark.checkpoint.dir`` (or the context's checkpoint directory when it was set in
code).  When neither is set on a local-mode session (a laptop or a test), a private
folder is made and registered as the checkpoint directory; on a cluster the setting
is required, because a machine-local folder would not be seen by the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if absent."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="busdrift-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, never reused."""
    return f"{checkpoint_root(spark)}/busdrift/{job}/{uuid.uuid4().hex}"
