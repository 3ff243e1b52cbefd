"""Session-level helpers: the shared scratch folder and sizing checks."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a dimension may have and still be broadcast to every task.
DIMENSION_ROW_LIMIT = 1_000_000


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Outputs, staging tables and checkpoints go below it so that every executor sees them.
    Only a local-mode session without the setting gets a fresh temporary folder (a single
    machine is its own shared storage); a cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="faregate-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the scratch root for one run's outputs."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def keep_repeated_json_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a key; the last value counts.

    Such text is valid JSON. Spark's VARIANT parser rejects it unless this setting is on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only after checking that it has at most `max_rows` rows.

    The check reads at most max_rows + 1 rows. Beyond the bound the frame is returned
    unhinted and the planner falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


__all__ = ["DIMENSION_ROW_LIMIT", "bounded_broadcast", "fresh_dir", "keep_repeated_json_keys", "scratch_root"]
