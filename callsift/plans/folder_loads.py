"""Runs that load a growing folder of CSV files into the raw, labelled and final tables.

A run first writes all it has to say into folders of its own: the records of the
three tables and the list of files it took, with the reason for each that it refused.
One record, written last, publishes them. Readers see published runs only, so a run
that stops anywhere has changed nothing, and the next one, whatever its name, takes
the same files again. A file is known by its name and content.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import FINAL_COLUMNS, RAW_COLUMNS
from ..session import read_if_written, stored
from ..sources.landing import parse_landed_files, records_of
from ..sources.landing_folder import LandingFolder
from .pipeline import label_calls, with_details_status

RUN = ("run string, attempt string, files_present long, files_loaded long, files_rejected long, files_skipped long, "
       "raw_rows long, labelled_rows long, final_rows long, nth long")


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """The files that lie below ``path`` now: ``file_name, size, content``."""
    spark.dataSource.register(LandingFolder)
    return spark.read.format("landing_folder").load(path)


class FolderLoads:
    """The three tables, the files taken so far and the published runs, all below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def runs(self) -> list[Row]:
        """The published runs in order, with the files each found and the rows it added."""
        published = read_if_written(self.spark, os.path.join(self.root, "_published"))
        return [] if published is None else sorted(published.collect(), key=lambda run: run["nth"])

    def table(self, name: str) -> DataFrame | None:
        """All published rows of ``raw``, ``labelled``, ``final`` or ``files``; None before the first run."""
        folders = [self._folder(name, run["attempt"]) for run in self.runs()]
        return self.spark.read.parquet(*folders) if folders else None

    def _folder(self, name: str, attempt: str) -> str:
        return os.path.join(self.root, name, f"attempt-{attempt}")

    def _written(self, name: str, attempt: str, rows: DataFrame) -> DataFrame:
        folder = self._folder(name, attempt)
        rows.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def load(self, files: DataFrame, model, run: str) -> Row:
        """Take the files that no published run has taken, and return the run's record.

        ``files`` holds each file_name with the same content once. A run name that is
        already published does nothing again. Each file is read and parsed once, and each
        stage is stored before the next one reads it. Without a ``model``, the run fills
        the raw table only.
        """
        runs = self.runs()
        for done in runs:
            if done["run"] == run:
                return done
        attempt = uuid.uuid4().hex
        keyed = files.select("file_name", "content", F.sha2("content", 256).alias("digest"))
        taken = self.table("files")
        if taken is None:
            keyed = keyed.withColumn("skipped", F.lit(False))
        else:
            keyed = (keyed.join(taken.select("file_name", "digest", F.lit(True).alias("skipped")), ["file_name", "digest"], "left")
                     .fillna(False, ["skipped"]).withColumn("content", F.when(~F.col("skipped"), F.col("content"))))
        parsed = stored(parse_landed_files(keyed).select("file_name", "digest", "skipped", "reject_reason", "rows"), "parsed-files")
        new = parsed.where("NOT skipped")
        self._written("files", attempt, new.select("file_name", "digest", "reject_reason"))

        raw = self._written("raw", attempt, records_of(new, "file_name").select(*RAW_COLUMNS, "file_name"))
        labelled_rows = final_rows = 0
        if model:
            labelled = self._written("labelled", attempt, label_calls(raw, model))
            labelled_rows = labelled.count()
            final_rows = self._written("final", attempt, with_details_status(labelled, model)).count()

        rejected = F.col("reject_reason").isNotNull()
        seen = parsed.agg(F.count("*").alias("present"), F.count_if(~F.col("skipped") & ~rejected).alias("loaded"),
                          F.count_if(~F.col("skipped") & rejected).alias("rejected"), F.count_if("skipped").alias("skipped")).first()
        record = (run, attempt, *seen, raw.count(), labelled_rows, final_rows, len(runs))
        published = self.spark.createDataFrame([record], RUN)
        published.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_published"))
        return published.first()

    def calls(self) -> DataFrame:
        """The final table's declared columns."""
        return self.table("final").select(*FINAL_COLUMNS)


def start_folder_load(spark: SparkSession, path: str, loads: FolderLoads, model, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Load the folder as a stream: each batch of new or changed files is a run of its own.

    A batch that is replayed after a stop finds its run published, or takes its files again.
    """
    spark.dataSource.register(LandingFolder)
    files = spark.readStream.format("landing_folder").option("log", os.path.join(checkpoint, "listings")).load(path)
    writer = (files.writeStream.foreachBatch(lambda batch, n: loads.load(batch, model, f"{checkpoint}#{n}") and None)
              .option("checkpointLocation", os.path.join(checkpoint, "stream")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
