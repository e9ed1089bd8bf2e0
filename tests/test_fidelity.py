"""Model output against what was said, and what customers call about next, on made-up calls with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from callsift import queries as Q
from callsift.functions.lexicon import Lexicon
from callsift.operators.fidelity import details_identifier_check, summary_identifier_coverage
from callsift.operators.reports import next_call_intents


def test_stored_numbers_are_spoken_invented_or_missed(spark):
    calls = spark.createDataFrame(
        [("a", "my claim is 12-3 45"), ("a", "again"), ("b", "CLM123456 and POL9"), ("c", None), ("d", "nothing"), ("e", "CLM1")],
        "audiofile string, conversation string")
    typed = spark.createDataFrame(
        [("a", "CLM12345", "POL7", []), ("b", "CLM12345", None, ["missing:PolicyNumber"]), ("c", "CLM1", None, []), ("d", None, "none", []),
         ("e", "CLM1", None, ["not_parsed"]), ("f", "CLM1", None, [])],
        "audiofile string, claim_number string, policy_number string, violations array<string>")
    assert {tuple(r) for r in details_identifier_check(calls, typed).collect()} == {
        ("a", "claim", "CLM12345", "spoken"), ("a", "policy", "POL7", "invented"), ("b", "claim", "CLM12345", "invented"),
        ("b", "policy", None, "missed"), ("d", "policy", "none", "invented")}


def test_summaries_keep_the_numbers_of_their_calls(spark):
    calls = spark.createDataFrame([("a", "CLM12 POL3"), ("a", "CLM12 POL3"), ("b", "CLM12"), ("c", "CLM5"), ("c", "CLM6"), ("d", "hello"), ("e", "POL1"),
                                   (None, "CLM1")], "audiofile string, conversation string")
    at = dt.datetime(2026, 1, 1)
    answers = spark.createDataFrame(
        [(i, file, "summary", "m", at, text, None) for i, (file, text) in enumerate([("a", "POL3, CLM12."), ("b", "CLM123 clm12"), ("c", "CLM5"), ("e", "")])],
        "answer_id long, audiofile string, task string, model string, answered_at timestamp, answer string, error string")
    got = {r["path"]: tuple(r)[1:] for r in summary_identifier_coverage(calls, answers, Lexicon()).collect()}
    assert got == {"rule": (4, 4, 4, 1.0), "model": (4, 4, 1, 0.25)}
    none = summary_identifier_coverage(calls.limit(0), answers, Lexicon()).collect()
    assert {tuple(r) for r in none} == {("rule", 0, 0, 0, None), ("model", 0, 0, 0, None)}


def test_next_calls_follow_by_day_then_file(spark):
    day = lambda n: dt.date(2026, 1, n)
    calls = spark.createDataFrame([("a", day(1)), ("b", day(4)), ("b", day(9)), ("c", day(4)), ("d", day(2)), ("e", None), ("f", day(1))],
                                  "audiofile string, datetime date")
    typed = spark.createDataFrame([("a", "Ann Lee", "Claim"), ("c", "ann  lee", "Quote"), ("b", "Ann Lee", " Claim "), ("d", "Bo", "Claim"),
                                   ("e", "Bo", "Quote"), ("f", "Bo", None), ("f", " ", "Quote")],
                                  "audiofile string, customer string, call_intent string")
    got = {(r["call_intent"], r["next_intent"]): tuple(r)[2:] for r in next_call_intents(calls, typed).collect()}
    third = pytest.approx(1 / 3)
    assert got == {("Claim", "Claim"): (1, third, 3.0), ("Claim", "Quote"): (1, third, 0.0), ("Claim", None): (1, third, None),
                   ("Quote", None): (1, 1.0, None)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_whole_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    checks = Q.details_identifier_check(spark, folder).toPandas()
    assert len(checks) and not checks.duplicated(["audiofile", "kind"]).any() and set(checks["status"]) <= {"spoken", "invented", "missed"}
    rule, model = sorted(Q.summary_identifier_coverage(spark, folder).collect(), key=lambda r: r["path"], reverse=True)
    assert rule["calls"] == model["calls"] > 0 and rule["kept"] == rule["summarised"] == rule["calls"] and model["kept"] <= model["summarised"]
    intents = Q.next_call_intents(spark, folder).toPandas()
    assert intents.groupby("call_intent")["share"].sum().round(9).eq(1).all()
