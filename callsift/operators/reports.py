"""Dashboard reports over calls, rule enrichments and the model's ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ..functions.lexicon import Lexicon
from ..functions.text import collapse_ws, nfc, strip_ws
from .answers import latest_answer_by_task, sentiment_value
from .rules import with_sentiment_outcome


def week_of(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.date_trunc("week", date).cast("date")


def month_of(date: Column) -> Column:
    return F.trunc(date, "month")


def calls_by_day(calls: DataFrame, lex: Lexicon) -> DataFrame:
    """Daily rows, distinct calls, talk time, mean rule sentiment and resolved share.

    Two-level aggregation: (day, audiofile) partials first, so the distinct
    call count needs no separate distinct shuffle and a storm day is reduced
    map-side like any other.
    """
    scored = with_sentiment_outcome(
        calls.where(F.col("datetime").isNotNull()).select("datetime", "audiofile", "duration", "conversation"), lex)
    rows = scored.select(
        "datetime", "audiofile",
        F.when(F.col("duration") >= 0, F.col("duration")).alias("talk"),
        "sentiment",
        (F.col("outcome") == "resolved").cast("int").alias("resolved"))
    per_file = rows.groupBy("datetime", "audiofile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("talk").alias("talk"),
        F.sum("sentiment").alias("s_sum"), F.count("sentiment").alias("s_n"),
        F.sum("resolved").alias("resolved"))
    return per_file.groupBy("datetime").agg(
        F.sum("n").alias("rows"),
        F.count("audiofile").alias("calls"),
        F.sum("talk").alias("talk_seconds"),
        (F.sum("s_sum") / F.sum("s_n")).alias("mean_sentiment"),
        (F.sum("resolved") / F.sum("n")).alias("resolved_share"))


def rated_calls(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """Distinct (audiofile, datetime) calls joined with their typed model details."""
    pairs = (calls.where(F.col("audiofile").isNotNull() & F.col("datetime").isNotNull())
             .select("audiofile", "datetime").distinct())
    return pairs.join(typed, "audiofile")


def _mix(calls: DataFrame, typed: DataFrame, period: Column, period_name: str,
         field: str, out_name: str) -> DataFrame:
    rated = rated_calls(calls, typed.select("audiofile", strip_ws_trim(field).alias(out_name)))
    per_call = rated.select(period.alias(period_name), out_name, "audiofile").distinct()
    cells = per_call.groupBy(period_name, out_name).agg(F.count(F.lit(1)).alias("calls"))
    total = F.sum("calls").over(Window.partitionBy(period_name))
    return cells.withColumn("share", F.col("calls") / total)


def strip_ws_trim(field: str) -> Column:
    return F.trim(F.col(field))


def intent_mix_by_week(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """Weekly mix of model-rated call intents (distinct calls and share of the week)."""
    return _mix(calls, typed, week_of(F.col("datetime")), "week", "call_intent", "call_intent")


def channel_mix(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """Monthly mix of the update channels the model reports."""
    return _mix(calls, typed, month_of(F.col("datetime")), "month", "mode_of_update", "mode_of_update")


def promoter_score_by_week(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """Weekly mean model promoter score and first-call-resolution score."""
    rated = rated_calls(calls, typed.select("audiofile", "net_promoter_score", "first_call_resolution"))
    per_call = rated.select(week_of(F.col("datetime")).alias("week"), "audiofile",
                            "net_promoter_score", "first_call_resolution").distinct()
    return per_call.groupBy("week").agg(
        F.count("net_promoter_score").alias("scored"),
        F.avg("net_promoter_score").alias("mean_nps"),
        F.avg("first_call_resolution").alias("mean_fcr"))


def representative_trend_by_week(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """Per representative and week: calls, mean promoter score, and the share of good ones among rated calls."""
    rated = rated_calls(calls, typed.select("audiofile", F.trim("representative").alias("representative"),
                                            "net_promoter_score", "call_quality"))
    per_call = (rated.where(F.col("representative").isNotNull())
                .select("representative", week_of(F.col("datetime")).alias("week"), "audiofile",
                        "net_promoter_score", "call_quality").distinct())
    return per_call.groupBy("representative", "week").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("net_promoter_score").alias("mean_nps"),
        F.avg((F.col("call_quality") == "Good").cast("int")).alias("good_share"))


def quality_by_intent(typed: DataFrame) -> DataFrame:
    """Cross-tab of model call quality by intent, with the share within each intent."""
    cells = (typed.select(F.trim("call_intent").alias("call_intent"), "call_quality")
             .groupBy("call_intent", "call_quality").agg(F.count(F.lit(1)).alias("calls")))
    return cells.withColumn("share", F.col("calls") / F.sum("calls").over(Window.partitionBy("call_intent")))


def representative_scorecard(typed: DataFrame, answers: DataFrame) -> DataFrame:
    """Per representative: calls, mean scores, share rated Good and mean sentiment."""
    sentiment = (latest_answer_by_task(answers, "sentiment", "sentiment_answer")
                 .select("audiofile", sentiment_value(F.col("sentiment_answer")).alias("sentiment")))
    rated = (typed.where(F.col("representative").isNotNull())
             .select("audiofile", F.trim("representative").alias("representative"),
                     "first_call_resolution", "call_quality", "net_promoter_score")
             .join(sentiment, "audiofile", "left"))
    good = F.when(F.col("call_quality").isNotNull(), (F.col("call_quality") == "Good").cast("double"))
    return rated.groupBy("representative").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("first_call_resolution").alias("mean_fcr"),
        F.avg(good).alias("good_share"),
        F.avg("net_promoter_score").alias("mean_nps"),
        F.avg("sentiment").alias("mean_sentiment"))


def customer_key(col: Column) -> Column:
    """NFC form, trimmed, inner white space collapsed, lower-cased; accents kept."""
    return F.lower(collapse_ws(strip_ws(nfc(col))))


def customer_contacts(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """How often each customer called and over which dates, matching spelling variants."""
    dates = (calls.where(F.col("audiofile").isNotNull())
             .groupBy("audiofile").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last")))
    keyed = (typed.select("audiofile", customer_key(F.col("customer")).alias("customer_key"))
             .where(F.col("customer_key").isNotNull() & (F.col("customer_key") != "")))
    return (keyed.join(dates, "audiofile", "left")
            .groupBy("customer_key").agg(
                F.count(F.lit(1)).alias("calls"),
                F.min("first").alias("first_date"),
                F.max("last").alias("last_date")))


def next_call_intents(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """What customers call about next after each intent, how soon, and how often they don't call again.

    A customer's calls are ordered by their earliest date, then by file name. Only the
    first call of each day is compared between days, so a customer with very many calls
    is sorted day by day. ``next_intent`` is NULL for a customer's last call.
    """
    dates = (calls.where(F.col("audiofile").isNotNull() & F.col("datetime").isNotNull())
             .groupBy("audiofile").agg(F.min("datetime").alias("day")))
    known = (typed.select("audiofile", customer_key(F.col("customer")).alias("customer"), F.trim("call_intent").alias("call_intent"))
             .where((F.col("customer") != "") & F.col("call_intent").isNotNull()).join(dates, "audiofile"))
    same_day = Window.partitionBy("customer", "day").orderBy("audiofile")
    later = Window.partitionBy("customer").orderBy("day")
    days = (known.groupBy("customer", "day").agg(F.min_by("call_intent", "audiofile").alias("first_intent"))
            .select("customer", "day", F.lead("day").over(later).alias("next_day"), F.lead("first_intent").over(later).alias("next_first")))
    followed = (known.withColumn("next_same_day", F.lead("call_intent").over(same_day)).join(days, ["customer", "day"])
                .select("call_intent", F.coalesce("next_same_day", "next_first").alias("next_intent"),
                        F.when(F.col("next_same_day").isNotNull(), 0).otherwise(F.datediff("next_day", "day")).alias("days")))
    counted = followed.groupBy("call_intent", "next_intent").agg(F.count(F.lit(1)).alias("calls"), F.avg("days").alias("mean_days"))
    share = F.col("calls") / F.sum("calls").over(Window.partitionBy("call_intent"))
    return counted.select("call_intent", "next_intent", "calls", share.alias("share"), "mean_days")
