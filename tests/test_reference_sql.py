"""Each job whose result SQL can state is compared with that SQL run in DuckDB.

Both the small scale and the odd copy of the tables (NULLs, repeated rows,
repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from callsift import queries as Q
from callsift.operators import answers, claims, reviews
from callsift.sources import landing

from helpers import duckdb_rows, rows_of

TABLES = ["call_transcripts", "model_answers", "qa_reviews", "landed_files", "cue_phrases"]

CASES = {
    "latest_model_answers": (Q.latest_model_answers, answers.LATEST_MODEL_ANSWERS_SQL),
    "model_answer_errors": (Q.model_answer_errors, answers.MODEL_ANSWER_ERRORS_SQL),
    "qa_review_latest": (Q.qa_review_latest, reviews.QA_REVIEW_LATEST_SQL),
    "reviewer_disagreements": (Q.reviewer_disagreements, reviews.REVIEWER_DISAGREEMENTS_SQL),
    "landing_manifest": (Q.landing_manifest, landing.LANDING_MANIFEST_SQL),
    "extract_identifiers": (Q.extract_identifiers, claims.CALL_IDENTIFIERS_SQL),
    "claim_call_history": (Q.claim_call_history, claims.CLAIM_CALL_HISTORY_SQL),
    "claim_policy_conflicts": (Q.claim_policy_conflicts, claims.CLAIM_POLICY_CONFLICTS_SQL),
    "repeat_calls_same_claim": (Q.repeat_calls_same_claim, claims.REPEAT_CALLS_SAME_CLAIM_SQL),
    "duplicate_calls_report": (Q.duplicate_calls_report, claims.DUPLICATE_CALLS_REPORT_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/{scale}"
    got = rows_of(job(spark, folder))
    want = duckdb_rows(folder, sql, TABLES)
    assert len(got) == len(want)
    assert got == want
