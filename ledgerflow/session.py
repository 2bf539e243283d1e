"""Session settings the ledger jobs rely on.

* UTC session time zone, so dates and timestamps without a zone never shift.
* ANSI mode, so a decimal overflow or a bad cast fails instead of becoming NULL.
* Adaptive execution, so small dimension sides are broadcast only once their
  runtime size is known to be under the threshold, skewed join partitions are
  split, and shuffle partitions are coalesced.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

LEDGER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow", **extra: str) -> SparkSession:
    """Create or reuse a session with the ledger settings applied.

    The web UI stays off unless ``spark.ui.enabled`` is passed as ``"true"``:
    batch jobs do not need it and it opens a port.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**LEDGER_CONF, "spark.ui.enabled": "false", **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a local-mode session without one gets a fresh folder of its own under
    the system temporary folder; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="ledgerflow-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledger jobs that keep state")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")
