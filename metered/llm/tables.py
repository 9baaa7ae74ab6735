"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from metered.sources.checkpoints import checkpoint_dir


def shared_path(spark, name: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks of
    the stage that runs. Results stay lazy and may read these tables later,
    so they are left in place for the checkpoint folder's own clean-up.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
