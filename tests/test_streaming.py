"""Streaming jobs give the same tables as their batch counterparts, across a stop and restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callsift.operators.answers import latest_answers
from callsift.plans.models import LoggedModel
from callsift.plans.pipeline import enrich_calls, label_calls
from callsift.schemas import RAW_SCHEMA
from callsift.streaming import answers as S
from callsift.streaming.enrich import LiveCalls

from helpers import rows_of

SCHEMA = "answer_id bigint, audiofile string, task string, model string, answered_at timestamp, answer string, error string"


def _log_rows():
    # Made-up answer log: retries, failures, a late-arriving older answer and a tie on answered_at.
    t = dt.datetime(2026, 1, 1, 9, 0, 0)
    m = dt.timedelta(minutes=1)
    return [
        (1, "a.mp3", "summary", "s", t, "first", None),
        (2, "a.mp3", "summary", "s", t + m, None, "timeout"),
        (3, "a.mp3", "summary", "s", t + 2 * m, "second", None),
        (4, "b.mp3", "details", "d", t, "{}", None),
        (5, "b.mp3", "details", "d", t, "{\"x\": 1}", None),
        (6, None, "summary", "s", t, "orphan", None),
        (7, "c.mp3", "sentiment", "v", t + 5 * m, "0.5", None),
        (8, "c.mp3", "sentiment", "v", t + 1 * m, "-0.5", None),
        (9, "d.mp3", "label", "l", t, None, "rate_limited"),
        (10, "a.mp3", "summary", "s", t + m, "late but older", None),
    ]


def test_latest_answers_stream_matches_batch(spark, tmp_path):
    rows = _log_rows()
    landing = tmp_path / "landing"
    sink = str(tmp_path / "sink")
    checkpoint = str(tmp_path / "checkpoint")

    def land(chunk, i):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(str(landing / f"part={i:03d}"))

    def run():
        stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(str(landing)))
        S.start_latest_answers(stream, sink, checkpoint).awaitTermination()

    # Answers arrive out of order, a few per file; the query stops half way and restarts.
    order = [6, 2, 9, 0, 4, 7, 1, 3, 5, 8]
    for i, k in enumerate(order[:5]):
        land([rows[k]], i)
    run()
    for i, k in enumerate(order[5:], start=5):
        land([rows[k]], i)
    run()

    streamed = S.current_answers(spark, sink)
    batch = latest_answers(spark.createDataFrame(rows, SCHEMA))
    assert rows_of(streamed) == rows_of(batch)
    got = {(r["audiofile"], r["task"]): r["answer"] for r in streamed.collect()}
    assert got == {("a.mp3", "summary"): "second", ("b.mp3", "details"): "{\"x\": 1}",
                   ("c.mp3", "sentiment"): "0.5"}


def test_late_answers_reach_calls_that_are_already_stored(spark, tmp_path):
    log = spark.createDataFrame(_log_rows(), SCHEMA)
    raw = spark.createDataFrame([(dt.date(2026, 1, 1), name, "hello", "u", 1.0) for name in ("a.mp3", "a.mp3", "b.mp3", None, "e.mp3")], RAW_SCHEMA)
    live = LiveCalls(spark, str(tmp_path))
    # Out of order; each batch is replayed, as after a stop, and a stop may also have undone the last step.
    early, late = log.where("answer_id IN (2, 4, 10)"), log.where("answer_id NOT IN (2, 4, 10)")
    for n, (add, batch) in enumerate([(live.add_answers, early), (live.add_calls, raw.limit(2)), (live.add_answers, late),
                                      (live.add_calls, raw.exceptAll(raw.limit(2)))]):
        for _ in range(2):
            add(batch, n)
    model = LoggedModel(log)
    as_text = lambda df: rows_of(df.withColumn("call_details", F.to_json("call_details")))
    assert as_text(live.rows()) == as_text(enrich_calls(label_calls(raw, model), model))


def test_answers_are_written_once_however_many_batches_follow(spark, tmp_path):
    # Made-up answers about the same calls, one task a batch.
    live = LiveCalls(spark, str(tmp_path))
    for n, task in enumerate(("summary", "details", "sentiment")):
        rows = [(10 * n + i, f"{i}.mp3", task, "m", dt.datetime(2026, 1, 1, 9, 0, 0), "0", None) for i in range(5)]
        live.add_answers(spark.createDataFrame(rows, SCHEMA), n)
    written = spark.read.option("recursiveFileLookup", True).schema("answer string").parquet(f"{tmp_path}/answers")
    assert written.count() == 15
