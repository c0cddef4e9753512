"""Session settings and shared scratch locations.

All operators work in UTC: rules compare and format event times as UTC wall
clock, so the session time zone must be UTC. Jobs that write intermediate or
result tables put them under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which is shared storage on a real cluster.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every emberline job relies on. AQE re-plans joins from measured
# sizes (broadcasting small sides, splitting skewed partitions of hot hosts).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "emberline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false",
                       "spark.ui.showConsoleProgress": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Make the session render and parse times in UTC, as all rules expect."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster, raises when the session names none: jobs never fall back
    to a machine-local folder there, because executors on other machines
    could not see it. A local-mode session, where the driver and executors
    share one machine, gets a fresh folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; emberline jobs keep their tables and "
            "checkpoints in that shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/emberline/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    Used by iterative jobs (lineage walks) so that plans do not grow with
    every round and lost executors do not force a recomputation from scratch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and return the written table.

    Cuts the lineage like :func:`cut_lineage` but computes ``df`` once, and
    what follows knows its size and reads only the columns it needs. Order and
    partitions aren't kept.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
