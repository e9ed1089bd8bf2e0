"""Batch-id keyed sink folders shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import read_if_written


def batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write (or rewrite on replay) one micro-batch's output."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def read_log(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """All batches written so far under ``root/name`` (empty when none)."""
    path = os.path.join(root, name)
    if schema is None:
        return spark.read.parquet(path)
    written = read_if_written(spark, path)
    return spark.createDataFrame([], schema + ", batch_id int") if written is None else written


def before(df: DataFrame, batch_id: int) -> DataFrame:
    """Rows written by earlier batches only, so a replayed batch ignores its own output."""
    return df.where(F.col("batch_id") < batch_id)
