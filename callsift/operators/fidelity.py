"""Whether what the model wrote about a call agrees with what was said in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.identifiers import identifier_columns
from ..functions.lexicon import Lexicon
from .answers import latest_answer_by_task
from .rules import summary_column

KINDS = {"claim": "all_claims", "policy": "all_policies"}


def _is_spoken(number: Column, text: Column) -> Column:
    """Whether the number's digits are in the text, with no more than spaces and hyphens between them."""
    digits = F.regexp_replace(number, "[^0-9]", "")
    pattern = F.concat(F.lit("(?<![0-9])"), F.regexp_replace(digits, "([0-9])(?=[0-9])", "$1[ -]*"), F.lit("(?![0-9])"))
    return (digits != "") & F.regexp_like(text, pattern)


def details_identifier_check(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """Per call and kind of number: did the customer say what the model stored?

    ``typed`` has one row per call, as ``call_details_typed`` returns them; answers
    that are no JSON object are left out. ``status`` is ``spoken``, ``invented``, or
    ``missed`` where the model stored none but a transcript of the call holds one.
    Each transcript is judged where it lies, so a call with many is never gathered.
    """
    parsed = typed.where(~F.arrays_overlap("violations", F.array(F.lit("not_parsed"), F.lit("not_object"))))
    said = (parsed.select("audiofile", *[f"{kind}_number" for kind in KINDS])
            .join(calls.where(F.col("conversation").isNotNull()).select("audiofile", "conversation"), "audiofile"))
    ids = identifier_columns(F.col("conversation"))
    judged = said.groupBy("audiofile").agg(*[column for kind, found in KINDS.items() for column in (
        F.max(f"{kind}_number").alias(f"{kind}_number"),
        F.bool_or(_is_spoken(F.col(f"{kind}_number"), F.col("conversation"))).alias(f"{kind}_spoken"),
        F.bool_or(F.size(ids[found]) > 0).alias(f"{kind}_heard"))])

    def status(kind: str) -> Column:
        return (F.when(F.col(f"{kind}_number").isNull(), F.when(F.col(f"{kind}_heard"), "missed"))
                .when(F.col(f"{kind}_spoken"), "spoken").otherwise("invented"))

    checks = [F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_number").alias("model_number"), status(kind).alias("status"))
              for kind in KINDS]
    return (judged.select("audiofile", F.explode(F.array(*checks)).alias("check"))
            .select("audiofile", "check.*").where(F.col("status").isNotNull()))


def summary_identifier_coverage(calls: DataFrame, answers: DataFrame, lex: Lexicon) -> DataFrame:
    """How many summaries keep every claim and policy number of their call: one row for the rules, one for the model.

    A call with several transcripts counts as kept when each transcript's numbers are in its summary.
    """
    def numbers(text: str) -> Column:
        ids = identifier_columns(F.col(text))
        return F.concat(*[ids[found] for found in KINDS.values()])

    rows = (calls.where(F.col("audiofile").isNotNull())
            .select("audiofile", numbers("conversation").alias("numbers"), summary_column(lex).alias("rule"))
            .where(F.size("numbers") > 0)
            .join(latest_answer_by_task(answers, "summary", "model"), "audiofile", "left"))
    paths = ("rule", "model")
    per_call = rows.groupBy("audiofile").agg(*[column for path in paths for column in (
        F.bool_or(F.col(path).isNotNull()).alias(f"{path}_has"),
        F.bool_and(F.col(path).isNotNull() & (F.size(F.array_except("numbers", numbers(path))) == 0)).alias(f"{path}_keeps"))])
    totals = per_call.agg(F.count(F.lit(1)).alias("calls"), *[
        F.count_if(f"{path}_{what}").alias(f"{path}_{what}") for path in paths for what in ("has", "keeps")])
    by_path = F.explode(F.array(*[F.struct(F.lit(path).alias("path"), "calls", F.col(f"{path}_has").alias("summarised"),
                                           F.col(f"{path}_keeps").alias("kept")) for path in paths])).alias("of")
    return totals.select(by_path).select("of.*", F.try_divide("of.kept", "of.summarised").alias("kept_share"))
