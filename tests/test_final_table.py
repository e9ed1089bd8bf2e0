"""Stored tables that change: only touched buckets are rewritten, and each change is seen whole or not at all."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from callsift.plans import final_table as T
from callsift.plans.models import AnswerTable
from callsift.plans.pipeline import enrich_calls, label_calls
from callsift.schemas import LABELLED_TABLE, RAW_SCHEMA, RAW_TABLE

from helpers import rows_of

HEAD = "datetime,audiofile,conversation,presigned_url_path,duration\n"
DAY = dt.date(2026, 1, 1)


def _answers(spark, rows):
    return AnswerTable(spark.createDataFrame(rows, "audiofile string, task string, answer string"))


def _landed(spark, *files):
    rows = [(i, f"{i}.csv", dt.datetime(2026, 1, 1, hour), HEAD + text) for i, hour, text in files]
    return spark.createDataFrame(rows, "file_id long, file_name string, landed_at timestamp, content string")


def _calls(table):
    return {r["audio_file_name"]: (r["raw_conversation"], r["call_summary"]) for r in table.rows().collect()}


def test_merging_in_any_order_and_again_gives_one_row_per_call(spark, tmp_path):
    model = _answers(spark, [("a", "summary", "old")])
    first = _landed(spark, (1, 9, "2026-01-01,a,first,u,1\n2026-01-01,b,one,u,1\n2026-01-01,b,two,u,1\n2026-01-01,,nameless,u,1\n"))
    later = _landed(spark, (2, 10, "2026-01-01,a,second,u,1\n2026-01-01,c,three,u,1\n"))
    wanted = {"a": ("second", "old"), "b": ("two", None), "c": ("three", None)}
    for name, order in (("in-order", [first, later, later]), ("late", [later, first])):
        table = T.final_table(spark, str(tmp_path / name), merged=True)
        assert table.rows().count() == 0
        for landed in order:
            T.merge_landings(table, landed, model)
        assert _calls(table) == wanted

    # A late answer rewrites the bucket of its call and no other.
    before = table._current()[1]
    new = _answers(spark, [("a", "summary", "new"), ("c", "summary", "not asked for")])
    changed = T.renew_answers(table, spark.createDataFrame([("a",), ("unknown",), (None,)], "audiofile string"), new)
    assert _calls(table) == wanted | {"a": ("second", "new")}
    after = table._current()[1]
    assert {bucket for bucket in before if before[bucket] != after[bucket]} <= set(changed) and len(changed) == 2


def test_a_stopped_change_is_not_seen(spark, tmp_path):
    table = T.call_table(spark, str(tmp_path), RAW_TABLE)
    rows = spark.createDataFrame([(DAY, "a", "x", "u", 1.0)] * 2, RAW_SCHEMA)
    table.append(rows)
    fail = F.udf(lambda text: 1 / 0, "string")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        table.change(rows, lambda held: held.withColumn("conversation", fail("conversation")))
    assert rows_of(table.rows()) == rows_of(rows)
    table.change(rows, lambda held: held.limit(0))
    assert table.rows().count() == 0
    table.append(rows)
    assert table.rows().count() == 2


def test_reviews_correct_two_keys_of_the_details(spark, tmp_path):
    details = {"a": '{"CallQuality": "Poor", "callquality": "x", "Issue": null, "Net Promoter Score": 12.5}', "b": "[1]",
               "c": '{"Issue": {"deep": [1, "é"]}}', "d": '{"CallQuality": "Good"}'}
    model = _answers(spark, [(name, "details", text) for name, text in details.items()])
    raw = spark.createDataFrame([(DAY, name, "hello", "u", 1.0) for name in [*"abcd", "a", None]], RAW_SCHEMA)
    table = T.final_table(spark, str(tmp_path))
    table.append(enrich_calls(label_calls(raw, model), model))
    reviews = spark.createDataFrame([("a", "Good", 90), ("b", "Good", 90), ("c", None, 10), ("d", "Poor", 101), ("e", "Poor", 20)],
                                    "audiofile string, call_quality string, promoter_score int")
    for _ in range(2):
        T.correct_by_reviews(table, reviews)
        got = sorted((r[0] or "", json.loads(r[1] or "0")) for r in table.rows().select("audio_file_name", F.to_json("call_details")).collect()
                     if r[0] != "a")
        assert got == [("", 0), ("b", [1]), ("c", {"Issue": {"deep": [1, "é"]}, "Net Promoter Score": 10}), ("d", {"CallQuality": "Poor"})]
        a = {r[0] for r in table.rows().where("audio_file_name = 'a'").select(F.to_json("call_details")).collect()}
        assert [json.loads(x) for x in a] == [{"CallQuality": "Good", "callquality": "x", "Issue": None, "Net Promoter Score": 90}]


@pytest.mark.parametrize(("text", "mentioned"), [
    ("POL12345", True), ("pol-1 23--45.", True), ("it is 12345", True), ("112345", False), ("123456", False), ("CLM12345", False),
    ("clm - 12345", False), ("CLM12345 and 12345", True), ("1234", False), ("", False), (None, False), ("1.2345", False)])
def test_policy_mentions(spark, text, mentioned):
    one = spark.createDataFrame([(text,)], "text string")
    assert one.select(T.mentions_policy(F.col("text"), "POL12345")).first()[0] is mentioned


def test_erasing_a_policy_takes_all_rows_of_its_calls(spark, tmp_path):
    model = _answers(spark, [])
    raw = spark.createDataFrame([(DAY, "a", "POL12345", "u", 1.0), (DAY, "a", "corrected", "u", 2.0), (DAY, "b", "CLM12345", "u", 1.0),
                                 (DAY, None, "pol 12345", "u", 1.0), (DAY, None, "other", "u", 1.0), (DAY, None, None, "u", 1.0)], RAW_SCHEMA)
    tables = {"raw": T.call_table(spark, str(tmp_path / "raw"), RAW_TABLE),
              "labelled": T.call_table(spark, str(tmp_path / "labelled"), LABELLED_TABLE), "final": T.final_table(spark, str(tmp_path / "final"))}
    tables["raw"].append(raw)
    tables["labelled"].append(label_calls(raw, model))
    tables["final"].append(enrich_calls(label_calls(raw, model), model))
    for _ in range(2):
        T.erase_policy(tables, "POL12345")
        for table in tables.values():
            assert rows_of(table.rows().select(*table.key)) == rows_of(raw.where("audiofile = 'b' OR conversation = 'other' OR conversation IS NULL")
                                                                       .select("audiofile", "conversation"))
