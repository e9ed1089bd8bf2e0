"""SQL forms of the prompt renderers and the pipeline tables give the same rows as the DataFrame forms."""

from __future__ import annotations

from pyspark.sql import functions as F

from callsift.operators import prompts
from callsift.schemas import LABELLED_TABLE, RAW_COLUMNS

from helpers import rows_of


def _calls(spark, odd_dir):
    calls = spark.read.parquet(f"{odd_dir}/call_transcripts.parquet")
    calls.createOrReplaceTempView("calls")
    prompts.register_prompt_functions(spark)
    return calls


def test_sql_prompt_function_matches_column_form(spark, odd_dir):
    calls = _calls(spark, odd_dir)
    want = rows_of(prompts.build_label_prompts(calls))
    scalar = spark.sql(f"SELECT {', '.join(RAW_COLUMNS)}, label_prompt(conversation) AS oneshort_prompt FROM calls")
    lateral = spark.sql(f"SELECT {', '.join('t.' + c for c in RAW_COLUMNS)}, p.oneshort_prompt FROM calls t, "
                        "LATERAL (SELECT label_prompt(t.conversation) AS oneshort_prompt) p")
    assert rows_of(scalar) == want
    assert rows_of(lateral) == want


def test_sql_table_function_keeps_every_row(spark, odd_dir):
    calls = _calls(spark, odd_dir)
    keys = ", ".join(RAW_COLUMNS)
    got = spark.sql(f"SELECT * FROM label_prompt_rows(TABLE(calls) PARTITION BY ({keys}))")
    assert rows_of(got) == rows_of(prompts.build_label_prompts(calls))
    assert rows_of(prompts.partitioned_prompt_function(calls)) == rows_of(prompts.build_label_prompts(calls))


def test_sql_details_and_summary_prompts(spark, odd_dir):
    calls = _calls(spark, odd_dir)
    got = spark.sql("SELECT details_prompt(conversation) AS d, summary_prompt(conversation) AS s FROM calls")
    want = calls.select(prompts.details_prompt(F.col("conversation")).alias("d"),
                        prompts.summary_prompt(F.col("conversation")).alias("s"))
    assert rows_of(got) == rows_of(want)


def test_label_prompts_sql_job(spark, odd_dir):
    from callsift import queries as Q
    assert rows_of(Q.label_prompts_sql(spark, odd_dir)) == rows_of(Q.build_label_prompts(spark, odd_dir))


def test_prompt_function_gets_many_groups_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(prompts, "_render_batch", lambda batch: batch[RAW_COLUMNS].assign(oneshort_prompt=str(len(batch))))
    calls = spark.range(0, 2000, 1, 1).selectExpr("date'2026-01-01' AS datetime", "string(id) AS audiofile", "'hello' AS conversation",
                                                  "string(null) AS presigned_url_path", "double(id) AS duration")
    sizes = [int(r["oneshort_prompt"]) for r in prompts.partitioned_prompt_function(calls).collect()]
    assert len(sizes) == 2000 and min(sizes) > 1
