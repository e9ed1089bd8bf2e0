"""Typed call details, CSV parsing and enrichment on small made-up rows with known results."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from callsift.functions.details import with_typed_details
from callsift.operators.answers import call_details_typed, salvage_model_json
from callsift.plans import pipeline as P
from callsift.plans.models import AnswerTable
from callsift.schemas import RAW_COLUMNS
from callsift.sources.landing import csv_infer_schema, infer_folder_schema, ingest_landed_csv, rejected_files

HEADER = ",".join(RAW_COLUMNS)


def test_promoter_score_takes_json_integers_only(spark):
    answers = [json.dumps({"Net Promoter Score": 76}), '{"Net Promoter Score": 85.7}', '{"Net Promoter Score": "85"}',
               '{"Net Promoter Score": 0}', "{}", None]
    typed = with_typed_details(spark.createDataFrame([(i, a) for i, a in enumerate(answers)], "i int, answer string"), "answer")
    rows = {r["i"]: r for r in typed.collect()}
    assert [rows[i]["net_promoter_score"] for i in range(6)] == [76, None, None, None, None, None]
    said = [[v for v in rows[i]["violations"] if "Promoter" in v] for i in range(5)]
    assert said == [[], *[[f"{kind}:Net Promoter Score"] for kind in ("type", "type", "range", "missing")]]


def _landed(spark, *contents):
    rows = [(i, f"f{i}.csv", dt.datetime(2026, 1, 2), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, file_name string, landed_at timestamp, content string")


def test_quotes_and_empty_fields(spark):
    quoted = '"' + '""' * 50_000 + '"'
    files = _landed(spark, f"{HEADER}\n2026-01-01,a,{quoted},,1.5\n", f'{HEADER}\n"",b,x,,1\n', f'{HEADER}\n2026-01-01,c,"",,\n',
                    "a,b\n1,2\n", f"{HEADER}\n" + "," * 50 + "\n")
    rows = {r["audiofile"]: r for r in ingest_landed_csv(files).collect()}
    assert set(rows) == {"a", "c"} and rows["a"]["conversation"] == '"' * 50_000 and rows["c"]["conversation"] == ""
    assert {r["file_id"]: r["reject_reason"] for r in rejected_files(files).collect()} == {1: "bad_date", 3: "bad_header", 4: "field_count"}
    assert {r["file_name"] for r in csv_infer_schema(files).collect()} == {"f0.csv", "f1.csv", "f2.csv"}


def test_landed_files_parse_as_python_reads_them(spark, small_dir):
    landed = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    refused = {r["file_name"] for r in rejected_files(landed).collect()}
    latest = {r["file_name"]: r["content"] for r in landed.orderBy("landed_at", "file_id").collect()}
    expected = []
    for name, content in latest.items():
        if name not in refused:
            records = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
            at = [h.strip().lower() for h in next(records)].index("conversation")
            expected += [(name, r[at]) for r in records]
    got = [(r["file_name"], r["conversation"] or "") for r in ingest_landed_csv(landed).collect()]
    assert sorted(got) == sorted(expected)


def test_details_stay_without_a_label(spark):
    answers = spark.createDataFrame([("a", "details", '{"Customer": "Kim"}')], "audiofile string, task string, answer string")
    calls = spark.createDataFrame([(dt.date(2026, 1, 1), "a", "hello", None, 1.0)],
                                  "datetime date, audiofile string, conversation string, presigned_url_path string, duration double")
    model = AnswerTable(answers)
    row = P.enrich_calls(P.label_calls(calls, model), model).selectExpr("prompted_conversation", "to_json(call_details) AS details").first()
    assert row["prompted_conversation"] is None and json.loads(row["details"]) == {"Customer": "Kim"}


def test_salvage_takes_the_one_object(spark):
    texts = ['Sure: {"b": 1, "a": {"c": "}"}} Bye', '{"a": 1} {"b": 2}', "none", '{"a": 1', '} {"a": 1}', '{"a": 1} {']
    rows = spark.createDataFrame([(i, "details", t) for i, t in enumerate(texts)], "answer_id int, task string, answer string")
    got = {r["answer_id"]: (r["salvaged"], r["keys"]) for r in salvage_model_json(rows).collect()}
    assert got == {0: (True, ["a", "b"]), 1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_one_schema_for_a_folder(spark):
    turned = ",".join(reversed(RAW_COLUMNS)).upper()
    files = _landed(spark, f"{HEADER}\n2026-01-01,a,7,,1\n2026-01-02,b,,,2.5\n", f"{turned}\n-3,,8,c,2026-02-30\n", f"{HEADER}\n", f"{HEADER}\nx,y\n")
    got = {r["column_name"]: tuple(r)[1:] for r in infer_folder_schema(files).collect()}
    assert got == {"datetime": (3, 3, 2, 0, 0, "string"), "audiofile": (3, 3, 0, 0, 0, "string"), "conversation": (3, 2, 0, 2, 2, "int"),
                   "presigned_url_path": (3, 0, 0, 0, 0, "string"), "duration": (3, 3, 0, 2, 3, "double")}


def test_a_filter_on_violations_does_not_parse_answers_again(spark, capsys):
    answers = spark.createDataFrame([], "answer_id long, audiofile string, task string, answered_at timestamp, model string, answer string")
    call_details_typed(answers).where(F.size("violations") == 0).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("parse_json" in line or "variant_get" in line for line in filters)
