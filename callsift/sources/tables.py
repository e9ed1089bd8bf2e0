"""Read the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).call_transcripts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
