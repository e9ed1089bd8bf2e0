"""Streaming ingest of landed CSV files into the raw table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import RAW_COLUMNS
from ..sources.landing import parse_landed_files, records_of
from .sinks import read_log, write_batch

RECORD_SCHEMA = ("datetime date, audiofile string, conversation string, presigned_url_path string, "
                 "duration double, file_name string, file_id bigint, landed_at timestamp")


def new_landings(landings: DataFrame) -> DataFrame:
    """Drop a landing whose file name and content equal an earlier one.

    Streaming deduplication keeps one state entry per distinct (name,
    content digest) and no watermark, so late landings are never dropped.
    """
    return (landings.withColumn("content_sha", F.sha2(F.col("content"), 256))
            .dropDuplicates(["file_name", "content_sha"]))


def start_ingest(landings: DataFrame, sink_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Parse each new landing as it arrives; append its records, quarantine refused files."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landed_files(batch)
        write_batch(records_of(parsed, "file_name", "file_id", "landed_at"), sink_root, "records", batch_id)
        write_batch(parsed.where(F.col("reject_reason").isNotNull())
                    .select("file_id", "file_name", "landed_at", "reject_reason"),
                    sink_root, "quarantine", batch_id)

    writer = (new_landings(landings).writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_records(spark: SparkSession, sink_root: str) -> DataFrame:
    """Records appended so far: the raw columns plus the file name."""
    return read_log(spark, sink_root, "records", RECORD_SCHEMA).select(*RAW_COLUMNS, "file_name")


def record_stream(spark: SparkSession, sink_root: str) -> DataFrame:
    """The appended records read back as a stream, for jobs downstream of ingest."""
    return (spark.readStream.schema(RECORD_SCHEMA + ", batch_id int")
            .parquet(f"{sink_root}/records"))
