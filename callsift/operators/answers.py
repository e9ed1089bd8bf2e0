"""Jobs over the log of model responses: current answers, parsing, retries, failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ..functions.details import DETAIL_FIELD_NAMES, with_typed_details
from ..functions.jsonparse import json_status, object_keys, object_span, strict_json
from ..functions.text import strip_ws, utc_date
from ..schemas import MODEL_TASKS
from ..sources.landing import materialize

ANSWER_COLUMNS = ["audiofile", "task", "answer_id", "answered_at", "model", "answer"]

# A plain decimal number: optional sign, digits, optional fraction; no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def latest_answers(answers: DataFrame) -> DataFrame:
    """Current response per (audiofile, task): latest answered_at, then greatest answer_id.

    Failed attempts (NULL answer) are ignored. ``max_by`` is a partial
    aggregate, so a call probed millions of times is reduced on the map side
    before the shuffle.
    """
    winner = F.max_by(F.struct("answer_id", "answered_at", "model", "answer"),
                      F.struct("answered_at", "answer_id"))
    return (answers.where(F.col("audiofile").isNotNull() & F.col("answer").isNotNull())
            .groupBy("audiofile", "task").agg(winner.alias("w"))
            .select("audiofile", "task", "w.answer_id", "w.answered_at", "w.model", "w.answer"))


def latest_answer_by_task(answers: DataFrame, task: str, name: str) -> DataFrame:
    """(audiofile, <name>) holding the current answer of one task."""
    return (latest_answers(answers.where(F.col("task") == task))
            .select("audiofile", F.col("answer").alias(name)))


def parse_model_json(answers: DataFrame) -> DataFrame:
    """Strict parse status and sorted top-level keys of every details answer."""
    value = strict_json(F.col("answer"))
    status = json_status(F.col("answer"), value)
    return (answers.where(F.col("task") == "details")
            .select("answer_id", "audiofile", status.alias("status"),
                    F.when(status == "object", object_keys(F.col("answer"))).alias("keys")))


def salvage_model_json(answers: DataFrame) -> DataFrame:
    """Recover the one JSON object wrapped in prose or code fences, for invalid answers."""
    parsed = (answers.where(F.col("task") == "details")
              .select("answer_id", "answer", json_status(F.col("answer"), strict_json(F.col("answer"))).alias("status"))
              .where(F.col("status") == "invalid"))
    span = object_span(F.col("answer"))
    with_span = parsed.select("answer_id", span.alias("span"))
    status = json_status(F.col("span"), strict_json(F.col("span")))
    salvaged = F.coalesce(status == "object", F.lit(False))
    return with_span.select("answer_id", salvaged.alias("salvaged"),
                            F.when(salvaged, object_keys(F.col("span"))).alias("keys"))


def sentiment_value(text: Column) -> Column:
    """A sentiment answer as a double: trimmed plain decimal within -1..1, else NULL."""
    t = strip_ws(text)
    value = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
    return F.when(value.between(-1.0, 1.0), value)


def typed_details(latest_details: DataFrame, answer_col: str = "answer") -> DataFrame:
    """Typed fields and violations of each row's details answer column.

    They are computed once per answer: a later filter on ``violations`` would
    otherwise be moved down to the answers and parse each one for every rule.
    """
    typed = with_typed_details(latest_details.select("audiofile", answer_col), answer_col)
    return materialize(typed.select("audiofile", *DETAIL_FIELD_NAMES))


def call_details_typed(answers: DataFrame) -> DataFrame:
    """One row per call with a current details answer: fifteen typed fields and violations."""
    latest = latest_answers(answers.where(F.col("task") == "details"))
    return typed_details(latest)


def call_details_violations(answers: DataFrame) -> DataFrame:
    """How many calls break each call-detail rule, and their share of all typed calls.

    Each typed row contributes one entry per violation plus one NULL entry,
    so a single aggregation yields both the per-rule counts and the total;
    the total is then spread over the (few) rule rows with a window.
    """
    entries = call_details_typed(answers).select(
        F.explode(F.concat("violations", F.array(F.lit(None).cast("string")))).alias("violation"))
    per_rule = entries.groupBy("violation").agg(F.count(F.lit(1)).alias("calls"))
    total = F.max(F.when(F.col("violation").isNull(), F.col("calls"))).over(Window.partitionBy())
    return (per_rule.withColumn("total", total)
            .where(F.col("violation").isNotNull())
            .select("violation", "calls", (F.col("calls") / F.col("total")).alias("share")))


def retry_queue(calls: DataFrame, answers: DataFrame) -> DataFrame:
    """(call, task) requests with no usable response yet, with the attempts made so far."""
    candidates = (calls.where(F.col("audiofile").isNotNull() & F.col("conversation").isNotNull())
                  .select("audiofile").distinct()
                  .select("audiofile", F.explode(F.array(*[F.lit(t) for t in MODEL_TASKS])).alias("task")))
    usable_first = F.struct("answered_at", "answer_id")
    per_pair = (answers.where(F.col("audiofile").isNotNull())
                .groupBy("audiofile", "task")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max_by(F.col("answer"), F.when(F.col("answer").isNotNull(), usable_first)).alias("answer"),
                     F.max(F.col("answer").isNotNull()).alias("answered")))
    joined = candidates.join(per_pair, ["audiofile", "task"], "left")
    status = json_status(F.col("answer"), strict_json(F.col("answer")))
    reason = (F.when(~F.coalesce(F.col("answered"), F.lit(False)), F.lit("no_answer"))
              .when((F.col("task") == "details") & (status != "object"), F.lit("bad_details"))
              .when((F.col("task") == "sentiment") & sentiment_value(F.col("answer")).isNull(), F.lit("bad_sentiment")))
    return (joined.select("audiofile", "task", reason.alias("reason"),
                          F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))
            .where(F.col("reason").isNotNull()))


def model_answer_latency(calls: DataFrame, answers: DataFrame) -> DataFrame:
    """Per call date and task: calls, those still waiting for a usable answer, and the others' mean delay in hours.

    A call's delay runs from the start of its first date to its first usable answer,
    however many came later. Details must be a JSON object, sentiments a number from -1 to 1.
    """
    days = (calls.where(F.col("audiofile").isNotNull()).groupBy("audiofile")
            .agg(F.min("datetime").alias("day"), F.count("conversation").alias("texts"))
            .where(F.col("day").isNotNull() & (F.col("texts") > 0)))
    requests = days.select("audiofile", "day", F.explode(F.array(*map(F.lit, MODEL_TASKS))).alias("task"))
    usable = (F.when(F.col("task") == "details", json_status(F.col("answer"), strict_json(F.col("answer"))) == "object")
              .when(F.col("task") == "sentiment", sentiment_value(F.col("answer")).isNotNull()).otherwise(F.col("answer").isNotNull()))
    first = answers.where(usable).groupBy("audiofile", "task").agg(F.min("answered_at").alias("answered_at"))
    hours = (F.unix_micros(F.col("answered_at").cast("timestamp")) - F.unix_date("day").cast("long") * 86_400_000_000) / 3_600_000_000
    waiting = F.count_if(F.col("answered_at").isNull())
    return (requests.join(first, ["audiofile", "task"], "left").groupBy("day", "task")
            .agg(F.count("*").alias("calls"), waiting.alias("waiting"), (waiting / F.count("*")).alias("waiting_share"),
                 F.avg(hours).alias("mean_delay_hours")))


def model_answer_errors(answers: DataFrame) -> DataFrame:
    """Daily failures of the model service by task and error kind, with the failure share."""
    day = utc_date(F.col("answered_at"))
    per_error = (answers.groupBy(day.alias("day"), "task", "error")
                 .agg(F.count(F.lit(1)).alias("n")))
    attempts = F.sum("n").over(Window.partitionBy("day", "task"))
    return (per_error.withColumn("attempts", attempts)
            .where(F.col("error").isNotNull())
            .select("day", "task", "error", F.col("n").alias("failures"), "attempts",
                    (F.col("n") / F.col("attempts")).alias("failure_share")))


# The result of latest_answers stated in SQL over the model_answers table.
LATEST_MODEL_ANSWERS_SQL = """
SELECT audiofile, task, answer_id, answered_at, model, answer
FROM (SELECT *, row_number() OVER (PARTITION BY audiofile, task
                                   ORDER BY answered_at DESC, answer_id DESC) AS rn
      FROM model_answers
      WHERE audiofile IS NOT NULL AND answer IS NOT NULL)
WHERE rn = 1
"""

# The result of model_answer_errors stated in SQL over the model_answers table.
MODEL_ANSWER_ERRORS_SQL = """
WITH a AS (SELECT CAST(answered_at AS DATE) AS day, task, error FROM model_answers),
     t AS (SELECT day, task, count(*) AS attempts FROM a GROUP BY day, task)
SELECT a.day, a.task, a.error, count(*) AS failures, t.attempts,
       count(*) / t.attempts AS failure_share
FROM a JOIN t ON a.day = t.day AND a.task = t.task
WHERE a.error IS NOT NULL
GROUP BY a.day, a.task, a.error, t.attempts
"""
