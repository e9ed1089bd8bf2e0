"""Running per-date counts of landed calls, late files included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from .sinks import before, read_log, write_batch


def start_calls_per_day(records: DataFrame, state_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep rows, distinct calls and distinct files per call date as records arrive.

    Each batch adds its row count and only the (date, call) and (date, file)
    pairs not seen in earlier batches; the pair logs are the state and are
    partitioned by batch so a replayed batch ignores its own earlier output.
    """
    spark = records.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("datetime").isNotNull())
        calls = dated.where(F.col("audiofile").isNotNull()).select("datetime", "audiofile").distinct()
        files = dated.select("datetime", "file_name").distinct()
        seen_calls = before(read_log(spark, state_root, "seen_calls", "datetime date, audiofile string"), batch_id)
        seen_files = before(read_log(spark, state_root, "seen_files", "datetime date, file_name string"), batch_id)
        new_calls = calls.join(seen_calls.drop("batch_id"), ["datetime", "audiofile"], "left_anti")
        new_files = files.join(seen_files.drop("batch_id"), ["datetime", "file_name"], "left_anti")
        write_batch(new_calls, state_root, "seen_calls", batch_id)
        write_batch(new_files, state_root, "seen_files", batch_id)
        rows = dated.groupBy("datetime").agg(F.count(F.lit(1)).alias("rows"))
        c = new_calls.groupBy("datetime").agg(F.count(F.lit(1)).alias("calls"))
        f = new_files.groupBy("datetime").agg(F.count(F.lit(1)).alias("files"))
        delta = (rows.join(c, "datetime", "full").join(f, "datetime", "full")
                 .na.fill(0, ["rows", "calls", "files"]))
        write_batch(delta, state_root, "deltas", batch_id)

    writer = records.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def calls_per_day(spark: SparkSession, state_root: str) -> DataFrame:
    """Current counts per call date."""
    deltas = read_log(spark, state_root, "deltas", "datetime date, rows bigint, calls bigint, files bigint")
    return deltas.groupBy("datetime").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("files").cast("bigint").alias("files"))
