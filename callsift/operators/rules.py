"""Rule-based enrichment of call transcripts in native Spark expressions.

These jobs stand in for a language model where none is available. They meet
the output shape of the model path (same columns and ranges) but are
heuristics, not equivalents of a model. Every job is a projection of the
transcript table: one output row per input row, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.identifiers import ANY_ID_PATTERN, count_ids, identifier_columns
from ..functions.lexicon import KINDS, Lexicon
from ..functions.text import bounded, sentences, strip_ws

def _conv() -> Column:
    return F.col("conversation")


def _lower(col: Column | None = None) -> Column:
    return F.lower(_conv() if col is None else col)


# -- identifiers ------------------------------------------------------------

def extract_identifiers(calls: DataFrame) -> DataFrame:
    """Leftmost claim and policy number per call, NotFound when absent, plus all of each."""
    ids = identifier_columns(_conv())
    return calls.select("audiofile", "datetime", *[c.alias(n) for n, c in ids.items()])


# -- sentiment and outcome --------------------------------------------------

_COUNTED_KINDS = {"_pos": "positive", "_neg": "negative", "_res": "resolved", "_fol": "followup"}


def with_cue_counts(calls: DataFrame, lex: Lexicon, text_col: str = "conversation") -> DataFrame:
    """Add _pos, _neg, _res and _fol: whole-word cue counts of each kind in the text.

    The lower-cased text is its own projection, read by the four scans; the
    counts are then plain columns, so the scores built on them never repeat a
    scan of the transcript.
    """
    lowered = calls.withColumn("_low", F.lower(F.col(text_col)))
    return lowered.withColumns({c: lex.count(F.col("_low"), k) for c, k in _COUNTED_KINDS.items()}).drop("_low")


def _sentiment(text: Column) -> Column:
    p, n = F.col("_pos"), F.col("_neg")
    return (F.when(text.isNull(), F.lit(None).cast("double"))
            .when((p + n) == 0, F.lit(0.0))
            .otherwise((p - n).cast("double") / (p + n).cast("double")))


def _outcome(text: Column) -> Column:
    r, f = F.col("_res"), F.col("_fol")
    return (F.when(text.isNull(), F.lit("unclear"))
            .when(r > f, F.lit("resolved"))
            .when(f > r, F.lit("follow_up"))
            .otherwise(F.lit("unclear")))


def with_sentiment_outcome(calls: DataFrame, lex: Lexicon, text_col: str = "conversation") -> DataFrame:
    """Add sentiment ((positive - negative) / (positive + negative), 0.0 with no hit) and
    outcome (resolved, follow_up or unclear by which cue kind occurs more)."""
    text = F.col(text_col)
    counted = with_cue_counts(calls, lex, text_col)
    return (counted.withColumns({"sentiment": _sentiment(text), "outcome": _outcome(text)})
            .drop(*_COUNTED_KINDS))


def score_sentiment(calls: DataFrame, lex: Lexicon) -> DataFrame:
    """(positive - negative) / (positive + negative) over whole-word cue hits; 0.0 with none."""
    counted = with_cue_counts(calls.select("audiofile", "datetime", "conversation"), lex)
    return counted.select("audiofile", "datetime",
                          F.col("_pos").cast("int").alias("positive_hits"),
                          F.col("_neg").cast("int").alias("negative_hits"),
                          _sentiment(_conv()).alias("sentiment"))


def call_outcomes(calls: DataFrame, lex: Lexicon) -> DataFrame:
    """Per call: claim, policy, caller sentiment and whether the call ended resolved."""
    ids = identifier_columns(_conv())
    scored = with_sentiment_outcome(calls.select("audiofile", "datetime", "conversation"), lex)
    return scored.select(
        "audiofile", "datetime",
        ids["claim_number"].alias("claim_number"),
        ids["policy_number"].alias("policy_number"),
        "sentiment", "outcome",
    )


def negative_unresolved_calls(calls: DataFrame, lex: Lexicon) -> DataFrame:
    """Escalation list: negative sentiment and an outcome other than resolved."""
    return (call_outcomes(calls, lex)
            .where((F.col("sentiment") < 0) & (F.col("outcome") != "resolved"))
            .select("audiofile", "datetime", "claim_number", "sentiment", "outcome"))


# -- intent -------------------------------------------------------------------

def classify_intent(calls: DataFrame, lex: Lexicon) -> DataFrame:
    """Two-word intent of the intent phrase that occurs first (longer wins at a tie)."""
    label, phrase = lex.first_label(_lower(), "intent")
    return calls.select("audiofile", label.alias("call_intent"), phrase.alias("matched_phrase"))


# -- extractive summary -------------------------------------------------------

def summary_column(lex: Lexicon, text: Column | None = None, top: int = 3) -> Column:
    text = _conv() if text is None else text
    every_kind = tuple(k for k in lex.phrases) or KINDS
    sents = sentences(text)
    scored = F.transform(
        sents,
        lambda s, i: F.struct(
            (-(lex.count(F.lower(s), every_kind) + count_ids(s))).alias("neg_score"),
            i.alias("pos"), s.alias("text")),
    )
    best = F.slice(F.array_sort(scored), 1, top)
    in_order = F.transform(F.array_sort(F.transform(best, lambda x: F.struct(x["pos"], x["text"]))),
                           lambda x: x["text"])
    joined = F.array_join(in_order, " ")
    ids = F.array_distinct(F.regexp_extract_all(text, F.lit(ANY_ID_PATTERN), 0))
    present = F.regexp_extract_all(joined, F.lit(ANY_ID_PATTERN), 0)
    missing = F.filter(ids, lambda x: ~F.array_contains(present, x))
    return F.when(text.isNotNull(), F.array_join(F.concat(F.array(joined), missing), " "))


def summarize_extractive(calls: DataFrame, lex: Lexicon, top: int = 3) -> DataFrame:
    """Top sentences by cue and identifier hits, in order, plus identifiers they miss."""
    return calls.select("audiofile", summary_column(lex, top=top).alias("call_summary"))


# -- follow-up promises -------------------------------------------------------

PROMISE_PATTERN = r"(?i)(?<![\p{L}\p{N}])within ([0-9]+) (hours|hour|days|day)(?![\p{L}\p{N}])"


def promise_columns(lex: Lexicon, text: Column | None = None, date: Column | None = None) -> dict[str, Column]:
    text = _conv() if text is None else text
    date = F.col("datetime") if date is None else date
    held = F.get(F.filter(sentences(text), lambda s: s.rlike(PROMISE_PATTERN)), 0)
    n = F.regexp_extract(held, PROMISE_PATTERN, 1).try_cast("int")
    unit = F.lower(F.regexp_extract(held, PROMISE_PATTERN, 2))
    hours = F.when(unit.startswith("day"), F.try_multiply(n, F.lit(24))).otherwise(n)
    channel, _ = lex.first_label(F.lower(held), "channel")
    due = F.date_add(date, F.ceil(hours / F.lit(24.0)).cast("int"))
    return {"promise_sentence": held, "promise_hours": hours.cast("int"), "channel": channel, "due_date": due}


def follow_up_promises(calls: DataFrame, lex: Lexicon) -> DataFrame:
    """Calls where the representative promised a follow-up within a stated time."""
    cols = promise_columns(lex)
    return (calls.select("audiofile", "datetime", *[c.alias(n) for n, c in cols.items()])
            .where(F.col("promise_sentence").isNotNull())
            .select("audiofile", "datetime", "promise_hours", "channel", "due_date"))


# -- transcript shape ---------------------------------------------------------

def _lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))


def _non_blank(lines: Column) -> Column:
    return F.filter(lines, lambda l: l.rlike(r"(?U)\S"))


def transcript_turn_stats(calls: DataFrame) -> DataFrame:
    """Characters, non-blank lines, words, and whether speaker labels are present."""
    present = _conv().isNotNull()
    kept = _non_blank(_lines(_conv()))
    first = strip_ws(F.get(kept, 0))
    return calls.select(
        "audiofile",
        F.when(present, F.length(_conv())).cast("int").alias("n_chars"),
        F.when(present, F.size(kept)).cast("int").alias("n_lines"),
        F.when(present, F.regexp_count(_conv(), F.lit(r"(?U)\S+"))).cast("int").alias("n_words"),
        F.when(present, F.coalesce(first.startswith("Representative:"), F.lit(False))).alias("labelled"),
    )


# -- speaker labelling --------------------------------------------------------

_NAME = r"[\p{Lu}][\p{L}'\-]+"
REP_INTRO = r"(?i:this is|my name is|name's|you're speaking with|speaking with) (" + _NAME + r")"
CUSTOMER_INTRO = r"(?i:my name is|it's|it is|this is|i am|i'm) (" + _NAME + r"(?: " + _NAME + r")?)"
TAG = r"^(Agent|Caller|Representative|Customer|Rep|Rep\.|Client)\s*:\s*"
_REP_TAGS = ["Agent", "Representative", "Rep", "Rep."]
_CUSTOMER_TAGS = ["Caller", "Customer", "Client"]
HEADER_REP = r"(?m)^\s*Representative:\s*(.+?)\s*$"
HEADER_CUSTOMER = r"(?m)^\s*Customer:\s*(.+?)\s*$"


def _speaker_turns(text: Column) -> Column:
    """The call as array<struct<role, text>>: one utterance per line, or per sentence.

    Existing Agent/Caller style tags decide the speaker (R or C); otherwise
    turns alternate, representative first.
    """
    lines = F.filter(F.transform(F.split(text, r"\r?\n"), strip_ws), lambda l: l != "")
    units = F.when(F.size(lines) > 1, lines).otherwise(sentences(text))
    return F.transform(units, lambda u, i: F.struct(
        F.when(F.regexp_extract(u, TAG, 1).isin(_REP_TAGS), F.lit("R"))
         .when(F.regexp_extract(u, TAG, 1).isin(_CUSTOMER_TAGS), F.lit("C"))
         .when(i % 2 == 0, F.lit("R")).otherwise(F.lit("C")).alias("role"),
        F.regexp_replace(u, TAG, "").alias("text")))


def _said_by(turns: Column, role: str) -> Column:
    return F.array_join(F.transform(F.filter(turns, lambda p: p["role"] == role), lambda p: p["text"]), "\n")


def with_speaker_labels(calls: DataFrame, text_col: str = "conversation") -> DataFrame:
    """Add representative, customer and labelled_text: the call as header lines plus Name: lines.

    Calls that already carry Representative and Customer header lines are
    kept as they are. The work is split over three projections so that the
    turn array and the two names are computed once per call and then read as
    plain columns; written as one nested expression, the names would be
    re-derived for every turn of the rewritten body.
    """
    text = F.col(text_col)
    staged = calls.withColumn("_turns", F.when(text.isNotNull(), _speaker_turns(text)))
    rep_found = F.regexp_extract(_said_by(F.col("_turns"), "R"), REP_INTRO, 1)
    cust_found = F.regexp_extract(_said_by(F.col("_turns"), "C"), CUSTOMER_INTRO, 1)
    staged = staged.withColumns({
        "_rep": F.when(rep_found != "", rep_found).otherwise(F.lit("Representative")),
        "_cust": F.when(cust_found != "", cust_found).otherwise(F.lit("Customer")),
    })
    rep, cust = F.col("_rep"), F.col("_cust")
    cust_first = F.substring_index(cust, " ", 1)
    body = F.array_join(F.transform(F.col("_turns"), lambda p: F.concat(
        F.when(p["role"] == "R", rep).otherwise(cust_first), F.lit(": "), p["text"])), "\n")
    rewritten = F.concat(F.lit("Representative: "), rep, F.lit("\nCustomer: "), cust, F.lit("\n\n"), body)
    already = F.coalesce(strip_ws(F.get(_non_blank(_lines(text)), 0)).startswith("Representative:"), F.lit(False))
    present = text.isNotNull()
    return staged.withColumns({
        "representative": F.when(present, F.when(already, F.regexp_extract(text, HEADER_REP, 1)).otherwise(rep)),
        "customer": F.when(present, F.when(already, F.regexp_extract(text, HEADER_CUSTOMER, 1)).otherwise(cust)),
        "labelled_text": F.when(present, F.when(already, text).otherwise(rewritten)),
    }).drop("_turns", "_rep", "_cust")


def label_speakers(calls: DataFrame) -> DataFrame:
    """Rule-based speaker labelling of each call."""
    return with_speaker_labels(calls.select("audiofile", "conversation")).drop("conversation")


# -- all fifteen call-detail fields -------------------------------------------

def _first_sentence_with(lex: Lexicon, sents: Column, kinds: tuple[str, ...]) -> Column:
    return F.get(F.filter(sents, lambda s: lex.count(F.lower(s), kinds) > 0), 0)


def with_call_details(calls: DataFrame, lex: Lexicon, text_col: str = "conversation") -> DataFrame:
    """Add the fifteen call-detail fields, derived by rules from the text.

    Names come from speaker labelling; identifiers are the first match or
    NotFound; intent and channel are the first cue phrase of their kind;
    issue, resolution and next steps are the first sentence carrying a cue
    of the matching kind. The resolution score starts at 0.5, rises with
    resolved cues, falls with follow-up cues and a stated promise, and is
    clamped to 0.01..0.99; the promoter score maps it and sentiment onto
    10..100, and the quality rating is a threshold on that score.

    Each stage reads the previous one's columns, so the text is scanned once
    per cue kind and the scores are not re-derived where they are reused.
    """
    text = F.col(text_col)
    present = text.isNotNull()

    def keep(c: Column) -> Column:
        return F.when(present, c)

    staged = with_speaker_labels(calls, text_col).drop("labelled_text")
    staged = with_cue_counts(staged, lex, text_col)
    ids = identifier_columns(text)
    staged = staged.withColumn("_sents", sentences(text)).withColumn("_low", F.lower(text))
    intent, _ = lex.first_label(F.col("_low"), "intent")
    channel, _ = lex.first_label(F.col("_low"), "channel")
    staged = staged.withColumns({
        "claim_number": keep(ids["claim_number"]),
        "policy_number": keep(ids["policy_number"]),
        "call_intent": keep(intent),
        "_channel": channel,
        "issue": keep(_first_sentence_with(lex, F.col("_sents"), ("intent",))),
        "resolution": keep(_first_sentence_with(lex, F.col("_sents"), ("resolved",))),
        "next_steps": keep(_first_sentence_with(lex, F.col("_sents"), ("followup",))),
        "_promised": text.rlike(PROMISE_PATTERN),
        "_sent": _sentiment(text),
    }).drop("_sents", "_low")
    r, f = F.col("_res"), F.col("_fol")
    raw_fcr = (F.lit(0.5) + F.lit(0.2) * r - F.lit(0.2) * f
               - F.when(F.col("_promised"), F.lit(0.2)).otherwise(F.lit(0.0)))
    staged = staged.withColumn("_fcr", F.round(F.least(F.greatest(raw_fcr, F.lit(0.01)), F.lit(0.99)), 2))
    nps = F.round(F.lit(10) + F.lit(90) * (F.lit(0.6) * F.col("_fcr")
                                           + F.lit(0.4) * (F.col("_sent") + F.lit(1.0)) / F.lit(2.0))).cast("int")
    staged = staged.withColumn("_nps", nps)
    quality = (F.when(F.col("_nps") >= 70, F.lit("Good"))
               .when(F.col("_nps") >= 40, F.lit("Average")).otherwise(F.lit("Poor")))
    return staged.withColumns({
        "call_to_action": F.coalesce(F.col("next_steps"), F.col("resolution")),
        "mode_of_update": keep(F.coalesce(F.col("_channel"), F.lit("Phone"))),
        "purpose_of_call": F.col("call_intent"),
        "response_mode": keep(F.lit("Phone")),
        "first_call_resolution": keep(F.col("_fcr")),
        "call_quality": keep(quality),
        "net_promoter_score": keep(F.col("_nps")),
    }).drop("_channel", "_promised", "_sent", "_fcr", "_nps", *_COUNTED_KINDS)


DETAIL_JSON_NAMES = {
    "representative": "Representative", "customer": "Customer", "claim_number": "ClaimNumber",
    "policy_number": "PolicyNumber", "call_intent": "CallIntent", "call_to_action": "CallToAction",
    "issue": "Issue", "resolution": "Resolution", "next_steps": "NextSteps",
    "mode_of_update": "ModeofUpdate", "purpose_of_call": "PurposeOfCall", "response_mode": "ResponseMode",
    "first_call_resolution": "FirstCallResolution", "call_quality": "CallQuality",
    "net_promoter_score": "Net Promoter Score",
}


def details_json(cols: dict[str, Column]) -> Column:
    """The record as a JSON object string with the model's key spelling."""
    return F.to_json(F.struct(*[cols[k].alias(v) for k, v in DETAIL_JSON_NAMES.items()]),
                     {"ignoreNullFields": "false"})


def extract_call_details_rules(calls: DataFrame, lex: Lexicon) -> DataFrame:
    """All fifteen call-detail fields per call, plus the record as JSON text."""
    fields = with_call_details(calls.select("audiofile", "datetime", "conversation"), lex)
    return fields.select(
        "audiofile", "datetime", *DETAIL_JSON_NAMES,
        F.when(_conv().isNotNull(), details_json({n: F.col(n) for n in DETAIL_JSON_NAMES})).alias("call_details_json"),
    )
