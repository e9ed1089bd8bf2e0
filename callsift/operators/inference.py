"""Batched completions from a caller-supplied language model.

The caller passes a picklable factory returning ``complete(model, prompts)
-> answers``. Each task builds the backend once, skips NULL prompts, sends
the rest in small batches, retries failed requests a bounded number of
times and checks that every batch returns as many answers as prompts.
Concurrency is the number of running tasks; the UDF is marked
nondeterministic so the optimizer never duplicates or reorders its calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, SparkSession, functions as F

Backend = Callable[[str, list[str]], list]


class AnswerCountMismatch(RuntimeError):
    """A batch came back with a different number of answers than prompts."""


@dataclass
class CompletionStats:
    """Driver-side counters of requests, failed requests and NULL answers."""

    requests: object
    failures: object

    @classmethod
    def create(cls, spark: SparkSession) -> "CompletionStats":
        sc = spark.sparkContext
        return cls(sc.accumulator(0), sc.accumulator(0))

    def summary(self) -> dict[str, int]:
        return {"requests": self.requests.value, "failures": self.failures.value}


def completion_column(prompt: Column, model: str, backend_factory: Callable[[], Backend], *,
                      batch_size: int = 8, max_retries: int = 2, on_mismatch: str = "null",
                      stats: CompletionStats | None = None) -> Column:
    """One completion per non-NULL prompt, aligned to its row; NULL when the request failed."""
    if on_mismatch not in ("null", "raise"):
        raise ValueError("on_mismatch must be 'null' or 'raise'")
    requests = stats.requests if stats else None
    failures = stats.failures if stats else None

    @F.pandas_udf("string")
    def complete(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        backend = backend_factory()
        for prompts in batches:
            out: list = [None] * len(prompts)
            todo = [i for i, p in enumerate(prompts) if p is not None]
            for start in range(0, len(todo), batch_size):
                chunk = todo[start:start + batch_size]
                texts = [prompts.iloc[i] for i in chunk]
                answers = None
                for _ in range(max_retries + 1):
                    if requests is not None:
                        requests.add(1)
                    try:
                        got = list(backend(model, texts))
                    except Exception:
                        if failures is not None:
                            failures.add(1)
                        continue
                    if len(got) != len(texts):
                        if on_mismatch == "raise":
                            raise AnswerCountMismatch(f"{len(got)} answers for {len(texts)} prompts")
                        if failures is not None:
                            failures.add(1)
                        break
                    answers = got
                    break
                if answers is not None:
                    for i, a in zip(chunk, answers):
                        out[i] = None if a is None else str(a)
            yield pd.Series(out, dtype=object)

    return complete.asNondeterministic()(prompt)
