"""Dashboard table: typed columns, and filters that skip most row groups."""

from __future__ import annotations

import datetime as dt
import random
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsift.operators.dashboard import dashboard_calls, write_for_filters
from callsift.plans.final_table import FINAL

from helpers import rows_of


def test_details_become_typed_columns(spark):
    texts = ['{"Issue": "glass", "CallQuality": " good ", "Net Promoter Score": 90, "FirstCallResolution": 0.5, "ClaimNumber": "NotFound"}',
             '{"Net Promoter Score": 101, "FirstCallResolution": "high"}', "[1]", None]
    rows = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "audio_file_name string, text string")
    calls = rows.withColumn("call_details", F.try_parse_json("text"))
    names = {c.split()[0]: c.split()[1] for c in FINAL.split(", ")}
    calls = calls.select(*[F.col(n) if n in calls.columns else F.lit(None).cast(t).alias(n) for n, t in names.items()])
    got = dashboard_calls(calls)
    assert len(got.columns) == 23
    picked = got.select("audio_file_name", "issue", "call_quality", "net_promoter_score", "first_call_resolution", "claim_number")
    assert rows_of(picked) == [("0", "glass", "Good", 90, 0.5, None), *[(str(i), None, None, None, None, None) for i in (1, 2, 3)]]


INTENTS = ["Claim Status", "New Claim", "Policy Change", "Billing Question", "Repair Delay", "Storm Damage"]


@pytest.mark.parametrize("condition", ["datetime = '2026-03-01'", "call_intent = 'Policy Change'", "call_quality = 'Poor'", "net_promoter_score > 95"])
def test_filters_read_part_of_the_stored_table(spark, tmp_path, condition):
    rng = random.Random(1)
    rows = [(dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(180)), f"{i}.mp3", rng.choice([None, *INTENTS]),
             rng.choice(["Good", "Good", "Average", "Poor", None]), rng.choice([None, rng.randint(10, 100)])) for i in range(8000)]
    calls = spark.createDataFrame(rows, "datetime date, audio_file_name string, call_intent string, call_quality string, net_promoter_score int")
    path = str(tmp_path / "table")
    write_for_filters(calls, path)
    assert rows_of(spark.read.parquet(path).where(condition)) == rows_of(calls.where(condition))
    column, operator, value = condition.split(" ", 2)
    value = {"datetime": dt.date(2026, 3, 1), "net_promoter_score": 95}.get(column, value.strip("'"))
    read = total = 0
    for file in glob(path + "/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            stats = group.column(meta.schema.names.index(column)).statistics
            total += group.num_rows
            if stats.has_min_max and stats.max >= value and (operator == ">" or stats.min <= value):
                read += group.num_rows
    assert total == len(rows) and read < 0.75 * total
