"""How long claims take to be resolved and calls wait for answers, on made-up rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from callsift.operators.answers import model_answer_latency
from callsift.operators.claims import claim_resolution_time


def _day(n: int) -> dt.date:
    return dt.date(2026, 1, n)


def test_days_and_calls_until_a_claim_is_resolved(spark):
    rows = [("a", _day(3), "C1", "open"), ("b", _day(5), "C1", "resolved"), ("c", _day(5), "C1", "open"), ("d", _day(9), "C1", "resolved"),
            ("b", _day(5), "C1", "resolved"), ("e", _day(2), "C2", "resolved"), ("f", _day(2), "C3", "open"), ("f", _day(4), "C3", "open"),
            ("g", _day(4), "C3", "open"), (None, _day(1), "C1", "resolved"), ("h", None, "C2", "open"), ("i", _day(1), "NotFound", "resolved")]
    outcomes = spark.createDataFrame(rows, "audiofile string, datetime date, claim_number string, outcome string")
    assert {tuple(r) for r in claim_resolution_time(outcomes).collect()} == {
        ("C1", _day(3), _day(5), 2, 3, True), ("C2", _day(2), _day(2), 0, 1, False), ("C3", _day(2), None, None, 2, False)}


def test_hours_until_the_first_usable_answer(spark):
    calls = spark.createDataFrame([("a", _day(2), "x"), ("a", _day(1), None), ("b", _day(1), "x"), ("c", None, "x"), ("d", _day(1), None)],
                                  "audiofile string, datetime date, conversation string")
    at = [dt.datetime(2026, 1, 1, hour, 30, tzinfo=dt.timezone.utc) for hour in range(6)]
    answers = spark.createDataFrame(
        [("a", "details", at[0], "{}x"), ("a", "details", at[3], "{}"), ("a", "details", at[1], '{"a": 1}'), ("b", "details", at[2], "{}"),
         ("a", "sentiment", at[0], "2"), ("b", "sentiment", at[4], " 0.5 "), ("b", "label", at[5], None), ("a", "label", at[5], "")],
        "audiofile string, task string, answered_at timestamp, answer string")
    got = {r["task"]: tuple(r) for r in model_answer_latency(calls, answers).collect()}
    assert got == {"details": (_day(1), "details", 2, 0, 0.0, pytest.approx(2.0)), "sentiment": (_day(1), "sentiment", 2, 1, 0.5, 4.5),
                   "label": (_day(1), "label", 2, 1, 0.5, 5.5), "summary": (_day(1), "summary", 2, 2, 1.0, None)}
