"""Where model answers come from: the service log, or a live model.

Both expose ``answer(df, task, prompt_col, out_col)``, which adds ``out_col``
holding the answer to each row's request. A NULL prompt is never sent and
gets a NULL answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from ..operators.answers import latest_answers
from ..operators.inference import Backend, CompletionStats, completion_column

DEFAULT_MODELS = {"label": "dialog-large", "details": "extract-small",
                  "summary": "summarizer-v1", "sentiment": "sentiment-v1"}


class AnswerTable:
    """Answers each request from a table holding one answer per (audiofile, task).

    The lookup is a distributed equi-join, not a per-row call. Whether a row
    asks is settled before the join, so prompts that nobody reads afterwards
    aren't shuffled.
    """

    def __init__(self, current: DataFrame):
        self.latest = current.select("audiofile", "task", "answer")

    def answer(self, df: DataFrame, task: str, prompt_col: str, out_col: str) -> DataFrame:
        got = (self.latest.where(F.col("task") == task)
               .select(F.col("audiofile").alias("_a_key"), F.col("answer").alias("_a_val")))
        asking = df.withColumn("_asks", F.col(prompt_col).isNotNull())
        joined = asking.join(got, asking["audiofile"] == got["_a_key"], "left")
        return joined.withColumn(out_col, F.when(F.col("_asks"), F.col("_a_val"))).drop("_asks", "_a_key", "_a_val")

    def answer_tasks(self, df: DataFrame, requests: dict[str, tuple[str, str]]) -> DataFrame:
        """``answer`` for several tasks at once: {task: (prompt_col, out_col)}.

        The current answers of all tasks are folded into one row per call
        first, so the (wide) request rows are joined, and shuffled, once
        rather than once per task.
        """
        slots = [f"_a{i}" for i in range(len(requests))]
        per_call = self._per_call(dict(zip(requests, slots)))
        asks = {f"_asks{s}": F.col(prompt).isNotNull() for (prompt, _), s in zip(requests.values(), slots)}
        asking = df.withColumns(asks)
        joined = asking.join(per_call, asking["audiofile"] == per_call["_a_key"], "left")
        outs = {out: F.when(F.col(f"_asks{s}"), F.col(s)) for (_, out), s in zip(requests.values(), slots)}
        return joined.withColumns(outs).drop("_a_key", *asks, *slots)

    def _per_call(self, slots: dict[str, str]) -> DataFrame:
        """One row per call, ``_a_key``, with its answer to each task in the column that ``slots`` names."""
        return (self.latest.where(F.col("task").isin(*slots))
                .groupBy(F.col("audiofile").alias("_a_key"))
                .agg(*[F.max(F.when(F.col("task") == t, F.col("answer"))).alias(s) for t, s in slots.items()]))


class LoggedModel(AnswerTable):
    """Answers each request with the latest logged response for its audiofile and task."""

    def __init__(self, answers: DataFrame):
        super().__init__(latest_answers(answers))


class GrowingLog(AnswerTable):
    """A ``LoggedModel`` for a few calls at a time, while the log keeps growing.

    ``calls`` has the audiofile of every call that will be asked about. The latest
    responses are picked and folded into one row per call in a single shuffle, which
    leaves out the responses about other calls where ``calls`` is small.
    """

    def __init__(self, answers: DataFrame, calls: DataFrame):
        self.log = answers.where(F.col("answer").isNotNull())
        self.calls = calls.select(F.col("audiofile").alias("_a_key")).where("_a_key IS NOT NULL").distinct()

    def answer(self, df: DataFrame, task: str, prompt_col: str, out_col: str) -> DataFrame:
        return self.answer_tasks(df, {task: (prompt_col, out_col)})

    def _per_call(self, slots: dict[str, str]) -> DataFrame:
        order = F.struct("answered_at", "answer_id")
        latest = (self.log.where(F.col("task").isin(*slots)).groupBy(F.col("audiofile").alias("_a_key"))
                  .agg(*[F.max_by("answer", F.when(F.col("task") == t, order)).alias(s) for t, s in slots.items()]))
        return latest.join(self.calls, "_a_key", "left_semi")


class LiveModel:
    """Sends each non-NULL prompt to a caller-supplied backend in small batches."""

    def __init__(self, backend_factory: Callable[[], Backend], models: dict[str, str] | None = None,
                 stats: CompletionStats | None = None, batch_size: int = 8, max_retries: int = 2):
        self.backend_factory = backend_factory
        self.models = dict(DEFAULT_MODELS, **(models or {}))
        self.stats = stats
        self.batch_size = batch_size
        self.max_retries = max_retries

    def answer(self, df: DataFrame, task: str, prompt_col: str, out_col: str) -> DataFrame:
        col = completion_column(F.col(prompt_col), self.models[task], self.backend_factory,
                                batch_size=self.batch_size, max_retries=self.max_retries, stats=self.stats)
        return df.withColumn(out_col, col)

    def answer_tasks(self, df: DataFrame, requests: dict[str, tuple[str, str]]) -> DataFrame:
        """``answer`` for several tasks: {task: (prompt_col, out_col)}."""
        for task, (prompt, out) in requests.items():
            df = self.answer(df, task, prompt, out)
        return df
