"""The shared folder for checkpoints, as the session names it.

On a cluster ``spark.checkpoint.dir`` names a folder on the shared file
system; lineage is cut by checkpointing there, never to a machine-local
folder. A session without the setting (a local test) falls back to a
folder inside its warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at :func:`checkpoint_dir` if unset."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(checkpoint_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For small intermediate tables that several branches of one result read;
    the checkpoint lives in the shared checkpoint folder, so a lost executor
    cannot take it away.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
