"""Current model response per (call, task) from a live, out-of-order answer log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from .sinks import read_log, write_batch

ANSWER_SCHEMA = ("audiofile string, task string, answer_id bigint, answered_at timestamp, "
                 "model string, answer string")


def latest_state(answers: DataFrame) -> DataFrame:
    """Streaming aggregation keeping the greatest (answered_at, answer_id) per pair.

    ``max_by`` state only moves forward, so an older answer arriving late
    changes nothing; there is no watermark, so nothing is dropped as late.
    """
    winner = F.max_by(F.struct("answer_id", "answered_at", "model", "answer"),
                      F.struct("answered_at", "answer_id"))
    return (answers.where(F.col("audiofile").isNotNull() & F.col("answer").isNotNull())
            .groupBy("audiofile", "task").agg(winner.alias("w"))
            .select("audiofile", "task", "w.answer_id", "w.answered_at", "w.model", "w.answer"))


def start_latest_answers(answers: DataFrame, sink_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write each batch's changed pairs (update mode) as an upsert batch of the answer table."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_root, "upserts", batch_id)

    writer = (latest_state(answers).writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_answers(spark: SparkSession, sink_root: str) -> DataFrame:
    """The answer table: for each pair, the value of its latest upsert."""
    log = read_log(spark, sink_root, "upserts", ANSWER_SCHEMA)
    winner = F.max_by(F.struct("answer_id", "answered_at", "model", "answer"), F.col("batch_id"))
    return (log.groupBy("audiofile", "task").agg(winner.alias("w"))
            .select("audiofile", "task", "w.answer_id", "w.answered_at", "w.model", "w.answer"))
