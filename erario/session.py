"""Session settings and the shared folder for job outputs.

Jobs that write tables (loads, upserts, deletes) put them in a folder under
the cluster's shared checkpoint directory (``spark.checkpoint.dir``), read
from the session. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique output folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/erario/{label}-{uuid.uuid4().hex[:12]}"
