"""Where jobs put intermediate and scratch tables.

Jobs that must materialize data (to cut a long lineage, or because a query's
result is a table they wrote) use the shared folder the cluster names as its
checkpoint directory. Only when a session has none (a local test session)
is a fresh local folder set up for it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one if unset.

    A Spark Connect client cannot set one, so there the folder must come
    from the session's ``spark.checkpoint.dir`` setting.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("the session needs spark.checkpoint.dir on shared storage")
        return configured
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not re.match(r"local(\[|$)", sc.master):
            raise ValueError("on a cluster, set spark.checkpoint.dir to a folder that all machines share")
        base = configured or tempfile.mkdtemp(prefix="marketlake-")
        sc.setCheckpointDir(base)
        current = sc.getCheckpointDir()
    return current


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the workspace for one run of one job."""
    return os.path.join(workspace(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def run_database(label: str) -> str:
    """A catalog namespace name unique to one run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
