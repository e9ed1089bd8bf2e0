"""Column names and declared types of the three pipeline tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the raw, labelled and final tables.
RAW_TABLE = "all_claims_raw"
LABELLED_TABLE = "transcript_info_extracted_qa"
FINAL_TABLE = "audio_claims_extracted_info"

RAW_COLUMNS = ["datetime", "audiofile", "conversation", "presigned_url_path", "duration"]

RAW_SCHEMA = T.StructType([
    T.StructField("datetime", T.DateType()),
    T.StructField("audiofile", T.StringType()),
    T.StructField("conversation", T.StringType()),
    T.StructField("presigned_url_path", T.StringType()),
    T.StructField("duration", T.DoubleType()),
])

LABELLED_COLUMNS = RAW_COLUMNS + ["oneshort_prompt", "extracted_info"]

FINAL_COLUMNS = [
    "datetime", "audio_file_name", "audio_full_file_path", "raw_conversation",
    "prompted_conversation", "duration", "call_details", "call_summary",
    "call_sentiment", "reponse_given",
]

# Longest file name the final table accepts (declared VARCHAR(100)).
MAX_FILE_NAME_CHARS = 100

# The fifteen keys of a call-details record, as the model is asked to spell them.
DETAIL_TEXT_KEYS = [
    ("Representative", "representative"),
    ("Customer", "customer"),
    ("ClaimNumber", "claim_number"),
    ("PolicyNumber", "policy_number"),
    ("CallIntent", "call_intent"),
    ("CallToAction", "call_to_action"),
    ("Issue", "issue"),
    ("Resolution", "resolution"),
    ("NextSteps", "next_steps"),
    ("ModeofUpdate", "mode_of_update"),
    ("PurposeOfCall", "purpose_of_call"),
    ("ResponseMode", "response_mode"),
]
DETAIL_FCR_KEY = ("FirstCallResolution", "first_call_resolution")
DETAIL_QUALITY_KEY = ("CallQuality", "call_quality")
DETAIL_NPS_KEY = ("Net Promoter Score", "net_promoter_score")
DETAIL_KEYS = DETAIL_TEXT_KEYS + [DETAIL_FCR_KEY, DETAIL_QUALITY_KEY, DETAIL_NPS_KEY]

# Markers the model uses for an identifier it could not find.
MISSING_ID_MARKERS = ["NotFound", "CL_NotAvailable", "POL_NotAvailable"]

QUALITY_LEVELS = ["Good", "Average", "Poor"]

MODEL_TASKS = ["label", "details", "summary", "sentiment"]
