"""A stored table whose rows can be changed: only the buckets that a change touches are written anew.

Rows are dealt to buckets by a hash of their key. A change writes the new state of
its buckets beside the old one and then publishes it with one record, so readers see
all of it or nothing, and rows that leave take their bucket's old files out of sight.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..session import read_if_written

BUCKETS = 64
PUBLISHED = "nth long, name string, version string, changed array<int>, held array<int>"


class BucketedTable:
    """The table below ``root``. ``key`` names the columns that decide a row's bucket; the first that isn't NULL counts."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: list[str], buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(*map(F.col, self.key))), F.lit(self.buckets)).cast("int")

    def _current(self) -> tuple[list[str | None], dict[int, str]]:
        """The names of the changes published so far, and the folder of each bucket that holds rows."""
        log = read_if_written(self.spark, os.path.join(self.root, "_published"))
        changes = [] if log is None else sorted(log.collect(), key=lambda change: change["nth"])
        folders: dict[int, str] = {}
        for change in changes:
            for bucket in change["changed"]:
                folders.pop(bucket, None)
            folders |= {bucket: f"{self.root}/{change['version']}/bucket={bucket}" for bucket in change["held"]}
        return [change["name"] for change in changes], folders

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def rows(self) -> DataFrame:
        return self._read(list(self._current()[1].values()))

    def change(self, touched: DataFrame, update: Callable[[DataFrame], DataFrame], name: str | None = None) -> list[int]:
        """Replace the rows of all buckets in which ``touched``, with the key's columns, has a row, by ``update`` of them.

        ``update`` gets every row of those buckets and returns what they shall hold from
        now on, rows with other keys included. Returns the buckets. A change whose ``name``
        was published before is not made again. One change must end before the next begins.
        """
        names, folders = self._current()
        if name is not None and name in names:
            return []
        changed = sorted(row[0] for row in touched.select(self._bucket().alias("bucket")).distinct().collect())
        if not changed:
            return []
        new = update(self._read([folders[bucket] for bucket in changed if bucket in folders])).select(*self.schema.names)
        version = f"version-{uuid.uuid4().hex}"
        # Rebalancing splits a bucket that holds far more than the others.
        (new.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{self.root}/{version}"))
        written = self.spark.read.schema(StructType([*self.schema, StructField("bucket", IntegerType())])).parquet(f"{self.root}/{version}")
        held = sorted(row[0] for row in written.select("bucket").distinct().collect())
        if not set(held) <= set(changed):
            raise ValueError("the update moved rows to buckets that it was not given")
        (self.spark.createDataFrame([(len(names), name, version, changed, held)], PUBLISHED).coalesce(1)
         .write.mode("append").parquet(os.path.join(self.root, "_published")))
        return changed

    def append(self, rows: DataFrame, name: str | None = None) -> list[int]:
        """Add rows to what is there. They are evaluated twice, so store them first if they are costly."""
        return self.change(rows, lambda held: held.unionByName(rows.select(*self.schema.names)), name)
