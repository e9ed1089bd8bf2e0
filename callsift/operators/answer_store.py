"""Model answers kept for good: a prompt that was answered once is never sent again.

The store below a folder names each answer by the digest of its model and prompt. A
run sends the distinct prompts that the store lacks, a part at a time, and each part
is written before the next is sent; a stop loses one part at most. Answers are then
joined back to all rows with the same prompt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import read_if_written, stored
from .inference import Backend, CompletionStats, completion_column

STORE = "request string, completion string, run int"


class AnswerStore:
    """The answers of one model, stored below ``root``; ``run`` tells which run got each."""

    def __init__(self, spark: SparkSession, root: str, model: str):
        self.spark = spark
        self.root = root
        self.model = model

    def answers(self) -> DataFrame:
        """``request, completion, run``, one row per answered prompt."""
        held = read_if_written(self.spark, self.root)
        return self.spark.createDataFrame([], STORE) if held is None else held

    def request(self, prompt: Column) -> Column:
        """What a prompt is known by; NULL for NULL."""
        return F.sha2(F.concat(F.lit(f"{len(self.model)}:{self.model}"), prompt), 256)

    def ask(self, rows: DataFrame, prompt: str, backend: Callable[[], Backend], run: int, parts: int = 8,
            stats: CompletionStats | None = None, batch_size: int = 8, max_retries: int = 2) -> None:
        """Send every distinct prompt of ``rows`` that has no answer yet. A request that fails stores nothing."""
        asked = rows.select(self.request(F.col(prompt)).alias("request"), F.col(prompt).alias("prompt")).where("prompt IS NOT NULL")
        # A digest stands for one prompt only, so any row of it will do.
        new = stored(asked.join(self.answers(), "request", "left_anti").dropDuplicates(["request"]), "new-prompts")
        completion = completion_column(F.col("prompt"), self.model, backend, stats=stats, batch_size=batch_size, max_retries=max_retries)
        for part in range(parts):
            some = new.where(F.pmod(F.xxhash64("request"), F.lit(parts)) == part)
            if not some.isEmpty():
                answered = some.select("request", completion.alias("completion"), F.lit(run).alias("run"))
                answered.where("completion IS NOT NULL").write.mode("append").parquet(self.root)

    def complete(self, rows: DataFrame, prompt: str, into: str = "completion", run: str = "sent_in_run") -> DataFrame:
        """``rows`` with the answer to each prompt and the run that got it; both NULL where there is none."""
        known = self.answers().select(F.col("request").alias("_request"), F.col("completion").alias(into), F.col("run").alias(run))
        return (rows.drop(into, run).withColumn("_request", self.request(F.col(prompt)))
                .join(known, "_request", "left").drop("_request"))
