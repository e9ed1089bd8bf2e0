"""Named jobs over a folder of input tables: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet file per table (call_transcripts, landed_files,
model_answers, qa_reviews, cue_phrases). Jobs that write tables put them in
a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .functions.lexicon import Lexicon
from .operators import answers as A
from .operators import cases, claims, dashboard, fidelity, predict, prompts, reports, reviews, rules, sampling, search, sketches
from .plans import pipeline as P
from .plans import final_table as final
from .plans.folder_loads import FolderLoads
from .plans.models import AnswerTable, LoggedModel
from .schemas import FINAL_COLUMNS, FINAL_TABLE, LABELLED_TABLE, RAW_COLUMNS, RAW_TABLE
from .session import scratch_path, stored
from .sources import landing as L
from .sources.tables import Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _lexicon(t: Tables) -> Lexicon:
    return Lexicon.from_table(t.cue_phrases)


def _typed(t: Tables) -> DataFrame:
    return A.call_details_typed(t.model_answers)


def _current_answers(t: Tables) -> AnswerTable:
    """The log's current answers, picked once and stored for all later lookups."""
    return AnswerTable(stored(A.latest_answers(t.model_answers), "current-answers"))


# -- rule enrichment of transcripts ------------------------------------------------

def call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rules.call_outcomes(t.call_transcripts, _lexicon(t))


def extract_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return rules.extract_identifiers(_tables(spark, folder).call_transcripts)


def score_sentiment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rules.score_sentiment(t.call_transcripts, _lexicon(t))


def classify_intent_rules(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rules.classify_intent(t.call_transcripts, _lexicon(t))


def summarize_calls_extractive(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rules.summarize_extractive(t.call_transcripts, _lexicon(t))


def follow_up_promises(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rules.follow_up_promises(t.call_transcripts, _lexicon(t))


def transcript_turn_stats(spark: SparkSession, folder: str) -> DataFrame:
    return rules.transcript_turn_stats(_tables(spark, folder).call_transcripts)


def label_speakers_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.label_speakers(_tables(spark, folder).call_transcripts)


def extract_call_details_rules(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rules.extract_call_details_rules(t.call_transcripts, _lexicon(t))


def negative_unresolved_calls(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rules.negative_unresolved_calls(t.call_transcripts, _lexicon(t))


def transcript_search(spark: SparkSession, folder: str, q: str = "windscreen crack") -> DataFrame:
    return search.transcript_search(_tables(spark, folder).call_transcripts, q)


# -- reports -------------------------------------------------------------------------

def calls_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.calls_by_day(t.call_transcripts, _lexicon(t))


def intent_mix_by_week(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.intent_mix_by_week(t.call_transcripts, _typed(t))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.channel_mix(t.call_transcripts, _typed(t))


def promoter_score_by_week(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.promoter_score_by_week(t.call_transcripts, _typed(t))


def quality_by_intent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quality_by_intent(_typed(_tables(spark, folder)))


def representative_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.representative_scorecard(_typed(t), t.model_answers)


def customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.customer_contacts(t.call_transcripts, _typed(t))


def next_call_intents(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.next_call_intents(t.call_transcripts, _typed(t))


def sample_calls_for_review(spark: SparkSession, folder: str, k: int = 2, seed: int = 17) -> DataFrame:
    t = _tables(spark, folder)
    return sampling.sample_calls_for_review(t.call_transcripts, _typed(t), k=k, seed=seed)


# -- claims ------------------------------------------------------------------------------

def claim_call_history(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claim_call_history(_tables(spark, folder).call_transcripts)


def claim_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claim_resolution_time(call_outcomes(spark, folder))


def claim_policy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return claims.claim_policy_conflicts(_tables(spark, folder).call_transcripts)


def repeat_calls_same_claim(spark: SparkSession, folder: str) -> DataFrame:
    return claims.repeat_calls_same_claim(_tables(spark, folder).call_transcripts)


def fcr_model_vs_repeat(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return claims.fcr_model_vs_repeat(t.call_transcripts, _typed(t))


def duplicate_calls_report(spark: SparkSession, folder: str) -> DataFrame:
    return claims.duplicate_calls_report(_tables(spark, folder).call_transcripts)


def claim_case_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return cases.claim_case_clusters(_tables(spark, folder).call_transcripts)


# -- approximate aggregates ------------------------------------------------------------

def approx_duration_quantiles_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_duration_quantiles_by_day(_tables(spark, folder).call_transcripts)


def approx_distinct_claims_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_claims_by_week(_tables(spark, folder).call_transcripts)


def approx_top_claims(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_claims(_tables(spark, folder).call_transcripts)


# -- model answers -------------------------------------------------------------------------

def latest_model_answers(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_answers(_tables(spark, folder).model_answers)


def parse_model_json(spark: SparkSession, folder: str) -> DataFrame:
    return A.parse_model_json(_tables(spark, folder).model_answers)


def salvage_model_json(spark: SparkSession, folder: str) -> DataFrame:
    return A.salvage_model_json(_tables(spark, folder).model_answers)


def call_details_typed(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(_tables(spark, folder))


def call_details_violations(spark: SparkSession, folder: str) -> DataFrame:
    return A.call_details_violations(_tables(spark, folder).model_answers)


def details_identifier_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fidelity.details_identifier_check(t.call_transcripts, _typed(t))


def summary_identifier_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return fidelity.summary_identifier_coverage(t.call_transcripts, t.model_answers, _lexicon(t))


def retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.retry_queue(t.call_transcripts, t.model_answers)


def model_answer_latency(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.model_answer_latency(t.call_transcripts, t.model_answers)


def model_answer_errors(spark: SparkSession, folder: str) -> DataFrame:
    return A.model_answer_errors(_tables(spark, folder).model_answers)


# -- human reviews -----------------------------------------------------------------------------

def qa_review_latest(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.qa_review_latest(_tables(spark, folder).qa_reviews)


def qa_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reviews.qa_model_agreement(reviews.qa_review_latest(t.qa_reviews), _typed(t))


def reviewer_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.reviewer_disagreements(_tables(spark, folder).qa_reviews)


def fcr_calibration_buckets(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reviews.fcr_calibration_buckets(reviews.qa_review_latest(t.qa_reviews), _typed(t))


def predict_call_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return predict.predict_call_quality(t.call_transcripts, t.qa_reviews, _lexicon(t)).predictions


def predict_first_call_resolution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return predict.predict_first_call_resolution(t.call_transcripts, t.qa_reviews, _lexicon(t)).predictions


def predict_promoter_score(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return predict.predict_promoter_score(t.call_transcripts, t.qa_reviews, _lexicon(t)).predictions


# -- landing area ------------------------------------------------------------------------------

def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_manifest(_tables(spark, folder).landed_files)


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    return L.csv_infer_schema(_tables(spark, folder).landed_files)


def infer_folder_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One type per column for all landed files together, and the counts of values that decide it."""
    return L.infer_folder_schema(_tables(spark, folder).landed_files)


def ingest_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after one run took every current landing; refused files are stored with the reason."""
    loads = FolderLoads(spark, scratch_path(spark, "ingested"))
    loads.load(L.current_landings(_tables(spark, folder).landed_files), None, "all")
    return loads.table("raw").select(*RAW_COLUMNS, "file_name")


def rejected_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Current landings the CSV parser refuses whole, with the reason, for the run report."""
    return L.rejected_files(_tables(spark, folder).landed_files)


def late_landed_calls(spark: SparkSession, folder: str, threshold_days: int = 7) -> DataFrame:
    return L.late_landed_calls(_tables(spark, folder).landed_files, threshold_days)


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after a run per month took the landings that no run before had taken, beside the calls it held."""
    t = _tables(spark, folder)
    loads = FolderLoads(spark, scratch_path(spark, "ingested"))
    landed = t.landed_files.withColumn("month", F.date_format("landed_at", "yyyy-MM"))
    for month, in landed.select("month").distinct().orderBy("month").collect():
        loads.load(P.first_landings(landed.where(F.col("month") == month)), None, month)
    held = t.call_transcripts.select(*RAW_COLUMNS, F.lit(None).cast("string").alias("file_name"))
    new = loads.table("raw")
    return held if new is None else held.unionByName(new)


# -- prompts and pipeline ----------------------------------------------------------------------

def build_label_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return prompts.build_label_prompts(_tables(spark, folder).call_transcripts)


def build_enrich_prompts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return prompts.build_enrich_prompts(t.call_transcripts, t.model_answers)


def label_prompts_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Labelling prompts rendered by the session's SQL function in a LATERAL subquery."""
    prompts.register_prompt_functions(spark)
    _tables(spark, folder).call_transcripts.createOrReplaceTempView("call_transcripts")
    cols = ", ".join(f"t.{c}" for c in RAW_COLUMNS)
    return spark.sql(f"SELECT {cols}, p.oneshort_prompt FROM call_transcripts t, "
                     "LATERAL (SELECT label_prompt(t.conversation) AS oneshort_prompt) p")


def partitioned_prompt_function(spark: SparkSession, folder: str) -> DataFrame:
    return prompts.partitioned_prompt_function(_tables(spark, folder).call_transcripts)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """All raw calls under the final table's names; those it must refuse go into quarantine as well."""
    return P.split_by_name(_tables(spark, folder).call_transcripts, scratch_path(spark, "refused-calls"))


def label_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled table for the raw calls and return it as stored."""
    t = _tables(spark, folder)
    wh = P.Warehouse(spark, scratch_path(spark, "label_calls"))
    return wh.write("labelled", "0", P.label_calls(t.call_transcripts, LoggedModel(t.model_answers)))


def enrich_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled and final tables for the raw calls; return the final one as stored."""
    t = _tables(spark, folder)
    model = LoggedModel(t.model_answers)
    wh = P.Warehouse(spark, scratch_path(spark, "enrich_calls"))
    labelled = wh.write("labelled", "0", P.label_calls(t.call_transcripts, model))
    return wh.write("final", "0", P.enrich_calls(labelled, model)).select(*FINAL_COLUMNS)


def load_data(spark: SparkSession, folder: str) -> DataFrame:
    """Full batch run over the landed files, answered from the model log."""
    t = _tables(spark, folder)
    calls, _ = P.load_data(spark, t.landed_files, _current_answers(t), scratch_path(spark, "load_data"))
    return calls


def load_data_reprocess_all(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return P.rerun_counts(spark, t.landed_files, LoggedModel(t.model_answers),
                          scratch_path(spark, "reprocess_all"), runs=3, reprocess_all=True)


def upsert_final_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The stored final table, one row per audio file name, after the landings of each month are merged into it."""
    t = _tables(spark, folder)
    model = _current_answers(t)
    table = final.final_table(spark, scratch_path(spark, "final-table"), merged=True)
    month = F.date_format("landed_at", "yyyy-MM")
    for name, in t.landed_files.select(month.alias("month")).distinct().orderBy("month").collect():
        final.merge_landings(table, t.landed_files.where(month == name), model)
    return table.rows().select(*FINAL_COLUMNS)


def apply_review_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The stored final table after reviewers' verdicts have replaced the model's quality and promoter score."""
    table = final.final_table(spark, scratch_path(spark, "final-table"))
    table.append(enrich_calls(spark, folder))
    final.correct_by_reviews(table, reviews.qa_review_latest(_tables(spark, folder).qa_reviews))
    return table.rows()


def erase_policy_calls(spark: SparkSession, folder: str, policy: str = "POL99900001") -> DataFrame:
    """What the raw, labelled and final tables still hold once every call about a policy is erased from them."""
    t = _tables(spark, folder)
    model = _current_answers(t)
    root = scratch_path(spark, "erased")
    tables = {"raw": final.call_table(spark, f"{root}/raw", RAW_TABLE), "labelled": final.call_table(spark, f"{root}/labelled", LABELLED_TABLE),
              "final": final.final_table(spark, f"{root}/final")}
    tables["raw"].append(t.call_transcripts)
    labelled = stored(P.label_calls(t.call_transcripts, model), "labelled")
    tables["labelled"].append(labelled)
    tables["final"].append(stored(P.enrich_calls(labelled, model), "final"))
    final.erase_policy(tables, policy)
    names = {"audio_file_name": "audiofile", "raw_conversation": "conversation", "audio_full_file_path": "presigned_url_path"}
    left = [table.rows().withColumnsRenamed(names).select(F.lit(name).alias("table_name"), *RAW_COLUMNS) for name, table in tables.items()]
    return left[0].unionAll(left[1]).unionAll(left[2])


def dashboard_call_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored dashboard table: every final-table row with the fifteen call details in typed columns."""
    path = scratch_path(spark, "dashboard")
    calls = stored(dashboard.dashboard_calls(enrich_calls(spark, folder)), "dashboard-calls")
    dashboard.write_for_filters(calls, path)
    return spark.read.schema(calls.schema).parquet(path)


# -- the pipeline's tables by name ---------------------------------------------------------------

def _load_tables(spark: SparkSession, folder: str) -> None:
    t = _tables(spark, folder)
    P.load_tables(spark, t.landed_files, LoggedModel(t.model_answers), scratch_path(spark, "tables"))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the three tables after a load, under common column names."""
    _load_tables(spark, folder)
    raw = spark.table(RAW_TABLE).withColumn("table_name", F.lit("raw"))
    labelled = (spark.table(LABELLED_TABLE).withColumn("table_name", F.lit("labelled"))
                .withColumnRenamed("extracted_info", "labelled_text"))
    final = spark.table(FINAL_TABLE).withColumn("table_name", F.lit("final")).withColumnsRenamed({
        "audio_file_name": "audiofile", "raw_conversation": "conversation",
        "audio_full_file_path": "presigned_url_path", "prompted_conversation": "labelled_text"})
    return (raw.unionByName(labelled, allowMissingColumns=True).unionByName(final, allowMissingColumns=True)
            .select("table_name", *RAW_COLUMNS, "oneshort_prompt", "labelled_text", "call_details", "call_summary",
                    "call_sentiment", "reponse_given"))


def representative_trend_by_week(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.representative_trend_by_week(t.call_transcripts, _typed(t))
