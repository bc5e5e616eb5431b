"""Session settings and the shared work folder for written tables.

Jobs that write tables (imports, quarantines, exports) need a folder every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only a
local-mode session without that setting gets a private temporary folder, which
is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs rely on: UTC session clock (all stored times are
# wall-clock TIMESTAMP_NTZ, so the zone only matters for epoch conversions) and
# adaptive execution so that shuffle partitions coalesce on small inputs and
# skewed join partitions are split on large ones.
RECOMMENDED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "paceline") -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_SQL_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set and the session runs in local mode does it create a
    temporary folder and register it as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="paceline-")
    sc.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared work folder for one job run."""
    return f"{checkpoint_root(spark)}/paceline/{job}-{uuid.uuid4().hex[:12]}"


def path_join(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
