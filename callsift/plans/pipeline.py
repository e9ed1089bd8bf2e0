"""The batch pipeline: raw, labelled and final call tables.

::

    landed CSV --ingest--> all_claims_raw                 (5 columns)
                  | labelling prompt, model 'label'
                  v
                transcript_info_extracted_qa             (7 columns)
                  | details (strict JSON), summary, sentiment
                  v
                audio_claims_extracted_info              (10 columns)

Each stage is written once, to its own ``run_id=<id>`` folder of the table,
and only then read by the next stage, so the model is asked once per row.
A completed stage is recorded in a commit log; a restarted run skips
committed stages and rewrites the folder of an unfinished one, so no record
is lost or doubled. Readers see only committed folders.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.jsonparse import json_status, strict_json
from ..operators.answers import sentiment_value
from ..operators.prompts import details_prompt, label_prompt, summary_prompt
from ..schemas import (FINAL_COLUMNS, FINAL_TABLE, LABELLED_COLUMNS, LABELLED_TABLE, MAX_FILE_NAME_CHARS,
                       RAW_COLUMNS, RAW_TABLE)
from ..session import read_if_written, stored
from ..sources import catalog
from ..sources.landing import current_landings, parse_landed_files, records_of

STAGES = ("raw", "labelled", "final")
TABLE_OF_STAGE = {"raw": RAW_TABLE, "labelled": LABELLED_TABLE, "final": FINAL_TABLE}


# -- transformations -----------------------------------------------------------

def label_calls(raw: DataFrame, model) -> DataFrame:
    """Raw columns plus the labelling prompt and the model's labelled transcript."""
    prompt = label_prompt(F.col("conversation"))
    answered = model.answer(raw.select(*RAW_COLUMNS, prompt.alias("_prompt")), "label", "_prompt", "extracted_info")
    # Rendered once more for the table, which costs less than carrying it through the model's join.
    return answered.withColumn("oneshort_prompt", prompt).select(*LABELLED_COLUMNS)


def accepted_name(name: Column) -> Column:
    """The final table takes NULL names and names of at most 100 characters."""
    return name.isNull() | (F.length(name) <= MAX_FILE_NAME_CHARS)


def conform_schema(calls: DataFrame) -> DataFrame:
    """Raw rows under the final table's names, with the name length and acceptance flag."""
    return calls.select(
        "datetime",
        F.col("audiofile").alias("audio_file_name"),
        F.col("presigned_url_path").alias("audio_full_file_path"),
        F.col("conversation").alias("raw_conversation"),
        "duration",
        F.length("audiofile").cast("int").alias("name_length"),
        accepted_name(F.col("audiofile")).alias("accepted"))


def enrich_calls(labelled: DataFrame, model) -> DataFrame:
    """Final-table rows: copied columns, parsed details, summary and sentiment."""
    return with_details_status(labelled, model).select(*FINAL_COLUMNS)


def with_details_status(labelled: DataFrame, model) -> DataFrame:
    """The final-table rows and ``details_status``, how the details answer parsed.

    Details are asked for whenever there is a conversation; where its labelled
    form is missing, the conversation itself goes into the request.

    Rows whose file name is too long for the final table are dropped here;
    :func:`refused_rows` lists them. Columns are selected by name, so the
    URL and transcript can never swap places.
    """
    rows = labelled.where(accepted_name(F.col("audiofile")))
    present = F.col("conversation").isNotNull()
    rows = rows.withColumn("_details_prompt", F.when(present, details_prompt(F.coalesce("extracted_info", "conversation"))))
    rows = rows.withColumn("_summary_prompt", F.when(present, summary_prompt(F.col("conversation"))))
    rows = rows.withColumn("_sentiment_prompt", F.when(present, F.col("conversation")))
    rows = model.answer_tasks(rows, {"details": ("_details_prompt", "_details"),
                                     "summary": ("_summary_prompt", "_summary"),
                                     "sentiment": ("_sentiment_prompt", "_sentiment")})
    return rows.select(
        "datetime",
        F.col("audiofile").cast("string").alias("audio_file_name"),
        F.col("presigned_url_path").alias("audio_full_file_path"),
        F.col("conversation").alias("raw_conversation"),
        F.when(present, F.col("extracted_info")).alias("prompted_conversation"),
        "duration",
        F.when(present, strict_json(F.col("_details"))).alias("call_details"),
        F.when(present, F.col("_summary")).alias("call_summary"),
        F.when(present, sentiment_value(F.col("_sentiment"))).alias("call_sentiment"),
        F.lit(None).cast("double").alias("reponse_given"),
        json_status(F.col("_details"), strict_json(F.col("_details"))).alias("details_status"))


def split_by_name(calls: DataFrame, quarantine: str) -> DataFrame:
    """``conform_schema`` of all rows; those that the final table must refuse are stored in ``quarantine`` too."""
    conformed = conform_schema(calls)
    conformed.where("NOT accepted").write.parquet(quarantine)
    return conformed


def refused_rows(labelled: DataFrame) -> DataFrame:
    """Rows the final table refuses (file name over 100 characters)."""
    return labelled.where(~accepted_name(F.col("audiofile")))


def winning_records(landed: DataFrame) -> DataFrame:
    """Upsert semantics in one pass: the last record per audiofile over all landings, and when it landed.

    Merging landings one at a time in landed_at order (ties by file_id), a
    later record replacing an earlier one within a file, leaves exactly the
    record with the greatest (landed_at, file_id, position) per audiofile,
    which ``max_by`` finds as a partial aggregate. Re-merging a file changes
    nothing because its records are already the winners or lose again.
    """
    parsed = parse_landed_files(landed)
    recs = (parsed.where(F.col("reject_reason").isNull())
            .select("landed_at", "file_id", F.posexplode("rows").alias("pos", "r"))
            .where(F.col("r.audiofile").isNotNull() & accepted_name(F.col("r.audiofile"))))
    best = F.max_by(F.struct("r", "landed_at", "file_id", "pos"), F.struct("landed_at", "file_id", "pos"))
    return recs.groupBy(F.col("r.audiofile").alias("_k")).agg(best.alias("w")).select("w.r.*", "w.landed_at", "w.file_id", "w.pos")


# -- durable runs ---------------------------------------------------------------

@dataclass
class RunReport:
    run_id: str
    rows: dict[str, int] = field(default_factory=dict)
    rejected_files: int = 0
    refused_rows: int = 0
    details_not_parsed: int = 0


class Warehouse:
    """The three tables under one root folder, with a commit log of finished stages."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str, run_id: str | None = None) -> str:
        base = os.path.join(self.root, table)
        return base if run_id is None else os.path.join(base, f"run_id={run_id}")

    def commits(self) -> DataFrame | None:
        return read_if_written(self.spark, self.path("_commits"))

    def committed(self, run_id: str, stage: str) -> bool:
        log = self.commits()
        return log is not None and log.where((F.col("run_id") == run_id) & (F.col("stage") == stage)).limit(1).count() > 0

    def commit(self, run_id: str, stage: str, rows: int) -> None:
        entry = self.spark.createDataFrame([(run_id, stage, rows)], "run_id string, stage string, rows bigint")
        entry.coalesce(1).write.mode("append").parquet(self.path("_commits"))

    def write(self, stage: str, run_id: str, df: DataFrame) -> DataFrame:
        """Write one run's rows of a stage (replacing any unfinished attempt) and commit."""
        target = self.path(TABLE_OF_STAGE[stage], run_id)
        df.write.mode("overwrite").parquet(target)
        stored = self.spark.read.parquet(target)
        self.commit(run_id, stage, stored.count())
        return stored

    def committed_rows(self, run_id: str) -> dict[str, int]:
        """Rows each stage stored for ``run_id``, as recorded when the stage was committed."""
        log = self.commits()
        found = {} if log is None else {
            r["stage"]: r["rows"]
            for r in log.where(F.col("run_id") == run_id).groupBy("stage").agg(F.max("rows").alias("rows")).collect()}
        return {s: found.get(s, 0) for s in STAGES}

    def read_run(self, stage: str, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self.path(TABLE_OF_STAGE[stage], run_id))

    def table(self, stage: str) -> DataFrame | None:
        """All committed rows of a stage's table."""
        log = self.commits()
        if log is None:
            return None
        df = read_if_written(self.spark, self.path(TABLE_OF_STAGE[stage]))
        runs = log.where(F.col("stage") == stage).select("run_id").distinct()
        return None if df is None else df.join(runs, "run_id", "left_semi").drop("run_id")

    def counts(self) -> dict[str, int]:
        out = {}
        for stage in STAGES:
            t = self.table(stage)
            out[stage] = 0 if t is None else t.count()
        return out


def load_data(spark: SparkSession, landed: DataFrame, model, root: str, run_id: str | None = None,
              reprocess_all: bool = False, until: str | None = None) -> tuple[DataFrame | None, RunReport]:
    """Run ingest, labelling and enrichment, filling the three tables under ``root``.

    With ``reprocess_all`` each stage re-reads its whole input table, as in
    the original application: repeated runs on the same files multiply rows.
    By default a stage reads only the batch its own run just wrote. ``until``
    stops after the named stage; running again with the same ``run_id``
    resumes after the last committed stage.
    Returns this run's final rows (as stored) and a report.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    wh = Warehouse(spark, root)
    report = RunReport(run_id)
    columns = ["file_id", "file_name", "landed_at", "reject_reason", "rows"]
    parsed = stored(parse_landed_files(current_landings(landed)).select(*columns), "parsed-files")
    quarantine_path = os.path.join(root, "_quarantine", f"run_id={run_id}")
    quarantine = parsed.where(F.col("reject_reason").isNotNull()).select("file_id", "file_name", "landed_at", "reject_reason")
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    report.rejected_files = spark.read.parquet(quarantine_path).count()

    if not wh.committed(run_id, "raw"):
        wh.write("raw", run_id, records_of(parsed, "file_name").select(*RAW_COLUMNS))
    if until == "raw":
        return None, report

    if not wh.committed(run_id, "labelled"):
        source = wh.table("raw") if reprocess_all else wh.read_run("raw", run_id)
        wh.write("labelled", run_id, label_calls(source, model))
    if until == "labelled":
        return None, report

    labelled = wh.table("labelled") if reprocess_all else wh.read_run("labelled", run_id)
    if not wh.committed(run_id, "final"):
        refused = refused_rows(labelled)
        refused.write.mode("overwrite").parquet(os.path.join(root, "_refused", f"run_id={run_id}"))
        wh.write("final", run_id, with_details_status(labelled, model))
    written = wh.read_run("final", run_id)
    final = written.select(*FINAL_COLUMNS)
    report.refused_rows = refused_rows(labelled).count()
    report.details_not_parsed = written.where(F.col("details_status") == "invalid").count()
    report.rows = wh.committed_rows(run_id)
    return final, report


def load_tables(spark: SparkSession, landed: DataFrame, model, root: str) -> RunReport:
    """One run into the catalog's raw, labelled and final tables, created anew and readable by name."""
    catalog.reset_tables(spark, root)
    _, report = load_data(spark, landed, model, root)
    for stage, table in TABLE_OF_STAGE.items():
        catalog.append(Warehouse(spark, root).read_run(stage, report.run_id), table)
    return report


def rerun_counts(spark: SparkSession, landed: DataFrame, model, root: str, runs: int = 3,
                 reprocess_all: bool = True) -> DataFrame:
    """Rows held by each table after 1..``runs`` successive runs on the same files."""
    out = []
    for k in range(1, runs + 1):
        load_data(spark, landed, model, root, reprocess_all=reprocess_all)
        for stage, n in Warehouse(spark, root).counts().items():
            out.append((k, stage, n))
    return spark.createDataFrame(out, "runs int, table_name string, rows bigint")


# -- incremental loading ----------------------------------------------------------

def first_landings(landed: DataFrame) -> DataFrame:
    """Landings that bring a (file name, content) pair for the first time.

    A copy under a new name is a new file; the same bytes landed again under
    the same name are skipped.
    """
    keyed = landed.withColumn("content_sha", F.sha2(F.col("content"), 256))
    firsts = (keyed.groupBy("file_name", "content_sha")
              .agg(F.min(F.struct("landed_at", "file_id")).alias("w"))
              .select(F.col("w.file_id").alias("file_id")))
    return keyed.join(firsts, "file_id", "left_semi")
