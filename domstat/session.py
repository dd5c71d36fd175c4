"""Where jobs keep their intermediate and persistent state.

Jobs never pick a machine-local folder: lineage cuts, streaming progress
and job-owned datasets all live under the shared folder that the cluster
names in ``spark.checkpoint.dir``.  Served catalog tables live under the
catalog's warehouse (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when none is set."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for job-owned state."""
    return "/".join([checkpoint_dir(spark), "domstat", *parts])


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_version() -> str:
    """A sortable, unique name for a new version of a dataset."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}_{uuid.uuid4().hex[:8]}"
