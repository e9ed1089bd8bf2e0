"""Answer store and completions: what is sent, how often, and to which row each answer goes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callsift.operators.answer_store import AnswerStore
from callsift.operators.inference import CompletionStats, completion_column

SENT = "log of requests, made up for the test"


@pytest.fixture
def backend(tmp_path):
    """A model that writes down each request and never answers the same way twice."""
    log = tmp_path / "requests"
    log.mkdir()

    def start():
        import uuid

        def answer(model, prompts):
            (log / uuid.uuid4().hex).write_text("\n".join([model, *prompts]))
            if "down" in prompts:
                raise TimeoutError(SENT)
            return [f"{prompt}!{uuid.uuid4().hex}" for prompt in prompts]
        return answer

    return start, lambda: [file.read_text().split("\n")[1:] for file in log.iterdir()]


def _rows(spark, *prompts):
    return spark.createDataFrame(list(enumerate(prompts)), "id int, prompt string").repartition(3)


def test_a_prompt_is_sent_once_for_all_rows_and_runs(spark, tmp_path, backend):
    start, sent = backend
    store = AnswerStore(spark, str(tmp_path / "store"), "m")
    first = _rows(spark, "a", "b", "a", None, "A", "a ", "")
    store.ask(first, "prompt", start, run=1)
    assert sorted(p for batch in sent() for p in batch) == ["", "A", "a", "a ", "b"]
    both = first.unionByName(_rows(spark, "b", "c", "c", "down"))
    for run in (2, 3):
        AnswerStore(spark, str(tmp_path / "store"), "m").ask(both, "prompt", start, run=run, batch_size=1, max_retries=0)
    everything = [p for batch in sent() for p in batch]
    assert sorted(everything) == ["", "A", "a", "a ", "b", "c", "down", "down"]

    got = store.complete(both, "prompt").collect()
    assert len(got) == 11
    answers = {}
    for row in got:
        if row["prompt"] in (None, "down"):
            assert row["completion"] is None and row["sent_in_run"] is None
        else:
            assert row["completion"].startswith(row["prompt"] + "!")
            assert row["sent_in_run"] == (2 if row["prompt"] == "c" else 1)
            assert answers.setdefault(row["prompt"], row["completion"]) == row["completion"]
    assert AnswerStore(spark, str(tmp_path / "store"), "other").complete(first, "prompt").where("completion IS NOT NULL").count() == 0


def test_completions_keep_row_order_batch_size_and_retries(spark, tmp_path):
    log = tmp_path / "batches"
    log.mkdir()

    def flaky():
        import uuid
        failed = set()

        def answer(model, prompts):
            (log / uuid.uuid4().hex).write_text(str(len(prompts)))
            if "p5" in prompts and not failed:
                failed.add("p5")
                raise TimeoutError(SENT)
            return prompts[:-1] if "p9" in prompts else [p.upper() for p in prompts]
        return answer

    stats = CompletionStats.create(spark)
    rows = spark.createDataFrame([(i, f"p{i}" if i % 4 else None) for i in range(13)], "id int, prompt string").coalesce(1)
    done = rows.withColumn("completion", completion_column(F.col("prompt"), "m", flaky, batch_size=2, stats=stats)).collect()
    # Of 1 2 | 3 5 | 6 7 | 9 10 | 11, the second fails once and the fourth lacks an answer.
    assert {r["id"]: r["completion"] for r in done} == {i: f"P{i}" if i % 4 and i not in (9, 10) else None for i in range(13)}
    assert sorted(file.read_text() for file in log.iterdir()) == ["1", "2", "2", "2", "2", "2"]
    assert stats.summary() == {"requests": 6, "failures": 2}
    strict = completion_column(F.col("prompt"), "m", flaky, batch_size=2, on_mismatch="raise")
    with pytest.raises(Exception, match="AnswerCountMismatch"):
        rows.withColumn("completion", strict).collect()
