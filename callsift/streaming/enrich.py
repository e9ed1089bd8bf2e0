"""A stored final table kept current by two streams: calls as they land, and model answers as they arrive."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.answers import ANSWER_COLUMNS
from ..plans.final_table import final_table, renew_answers
from ..plans.models import GrowingLog
from ..plans.pipeline import enrich_calls, label_calls
from ..schemas import FINAL_COLUMNS, RAW_COLUMNS
from ..session import stored
from .answers import ANSWER_SCHEMA
from .sinks import batch_path, read_log, write_batch


class LiveCalls:
    """The final table and the answers it rests on, below one folder; either stream may run ahead of the other.

    New calls are stored with the answers known by then. Answers are only ever added to
    their log, so a batch of them costs no more as the log grows, and the calls they are
    about are enriched again, in their own buckets. A batch of calls that is replayed
    after a stop is not added again; one of answers is written anew and enriches its
    calls once more, which gives the same rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.calls = final_table(spark, f"{root}/final")
        self._one_at_a_time = Lock()

    def _model(self, calls: DataFrame) -> GrowingLog:
        return GrowingLog(read_log(self.spark, self.root, "answers", ANSWER_SCHEMA), calls)

    def add_calls(self, batch: DataFrame, n: int) -> None:
        with self._one_at_a_time:
            model = self._model(batch)
            self.calls.append(stored(enrich_calls(label_calls(batch.select(*RAW_COLUMNS), model), model), "new-calls"), f"calls-{n}")

    def add_answers(self, batch: DataFrame, n: int) -> None:
        with self._one_at_a_time:
            usable = F.col("audiofile").isNotNull() & F.col("answer").isNotNull()
            write_batch(batch.where(usable).select(*ANSWER_COLUMNS), self.root, "answers", n)
            new = self.spark.read.schema(ANSWER_SCHEMA).parquet(batch_path(self.root, "answers", n))
            renew_answers(self.calls, new, self._model(new))

    def rows(self) -> DataFrame:
        """The final table as of now."""
        return self.calls.rows().select(*FINAL_COLUMNS)

    def start_calls(self, records: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _start(records, self.add_calls, checkpoint, available_now)

    def start_answers(self, answers: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _start(answers.where(F.col("answer").isNotNull()), self.add_answers, checkpoint, available_now)


def _start(stream: DataFrame, add, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
