"""Prompt rendering: a column expression per row, or a grouped table function.

The fixed texts are joined on the driver into two literals, so rendering is
one ``concat`` in the scan's stage: no shuffle and no Python worker.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.functions import udtf

from ..schemas import RAW_COLUMNS
from .answers import latest_answer_by_task

LABEL_PROMPT_HEAD = """[INST] You turn call-centre transcripts into speaker-labelled dialogue.
The transcript between the transcript tags is a phone call between an insurance representative,
who answers the call, and a customer. Find the representative's name and the customer's full name.
Reply with exactly two header lines, one blank line, and then one line per turn written as
"Name: words spoken", using the representative's name and the customer's first name.
Keep every turn, in order, with its words unchanged. Reply with the dialogue only.

Example reply:
Representative: Priya
Customer: Tom Becker

Priya: Good morning, you are through to home claims, Priya speaking.
Tom: Hi Priya, this is Tom Becker. I am ringing about water damage in my kitchen.
Priya: I am sorry to hear that, Tom. Do you have your claim number to hand?
Tom: Yes, it is CLM00001234.
Priya: Thank you. The loss adjuster has approved the repair, so you are all set.
Tom: Brilliant, thanks for your help.

<transcript>
"""
LABEL_PROMPT_TAIL = """
</transcript>
[/INST] Reply:
"""

DETAILS_PROMPT_HEAD = """[INST] Read the speaker-labelled call between the question tags and reply with one JSON
object and nothing else: no preamble, no code fence, no explanation. Use exactly these keys:
"Representative", "Customer", "ClaimNumber", "PolicyNumber", "CallIntent", "CallToAction",
"Issue", "Resolution", "NextSteps", "ModeofUpdate", "PurposeOfCall", "ResponseMode",
"FirstCallResolution", "CallQuality", "Net Promoter Score".
Rules: all values are JSON strings except FirstCallResolution, a number from 0.01 to 0.99 giving
how likely the call resolved the issue at first contact (a promised follow-up means low), and
Net Promoter Score, an integer from 10 to 100 reflecting response time and the representative's
skill. ClaimNumber and PolicyNumber are "NotFound" when the call has none. CallIntent is two words.
CallQuality is "Good", "Average" or "Poor", judged on communication, protocol and handling.
<question>
"""
DETAILS_PROMPT_TAIL = """
</question>
[/INST] JSON:
"""

SUMMARY_PROMPT_HEAD = """Summarise the phone call between the con tags in two or three sentences. Keep every claim
number and policy number that the call mentions. Reply with the summary only.
<con>
"""
SUMMARY_PROMPT_TAIL = """
</con>
"""


def neutralize_tags(text: Column, *tags: str) -> Column:
    """Escape the given tags inside wrapped text so each occurs in the prompt only once."""
    out = text
    for tag in tags:
        escaped = tag.replace("<", "&lt;").replace(">", "&gt;")
        out = F.replace(out, F.lit(tag), F.lit(escaped))
    return out


def label_prompt(text: Column) -> Column:
    """Labelling prompt for one transcript; NULL transcript gives NULL."""
    return F.concat(F.lit(LABEL_PROMPT_HEAD), neutralize_tags(text, "</transcript>"), F.lit(LABEL_PROMPT_TAIL))


def details_prompt(labelled: Column) -> Column:
    return F.concat(F.lit(DETAILS_PROMPT_HEAD), neutralize_tags(labelled, "<question>", "</question>"),
                    F.lit(DETAILS_PROMPT_TAIL))


def summary_prompt(text: Column) -> Column:
    return F.concat(F.lit(SUMMARY_PROMPT_HEAD), neutralize_tags(text, "<con>", "</con>"), F.lit(SUMMARY_PROMPT_TAIL))


def build_label_prompts(calls: DataFrame) -> DataFrame:
    """The five raw columns plus each call's labelling prompt."""
    return calls.select(*RAW_COLUMNS, label_prompt(F.col("conversation")).alias("oneshort_prompt"))


def build_enrich_prompts(calls: DataFrame, answers: DataFrame) -> DataFrame:
    """Details prompt around the current label answer, summary prompt around the transcript."""
    labels = latest_answer_by_task(answers, "label", "extracted_info")
    joined = calls.select("audiofile", "conversation").join(labels, "audiofile", "left")
    return joined.select("audiofile", "extracted_info",
                         details_prompt(F.col("extracted_info")).alias("details_prompt"),
                         summary_prompt(F.col("conversation")).alias("summary_prompt"))


PROMPT_ROW_SCHEMA = ("datetime date, audiofile string, conversation string, presigned_url_path string, "
                     "duration double, oneshort_prompt string")


# Batches that the rows of one input partition are dealt to.
PROMPT_LOTS = 64


def _render_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Table-function body: one prompt per input row of some key groups."""
    conv = batch["conversation"]
    body = conv.map(lambda s: s.replace("</transcript>", "&lt;/transcript&gt;"), na_action="ignore")
    prompts = body.map(lambda s: LABEL_PROMPT_HEAD + s + LABEL_PROMPT_TAIL, na_action="ignore")
    out = batch[RAW_COLUMNS].copy()
    out["oneshort_prompt"] = prompts.astype(object).where(prompts.notna(), None)
    return out


def partitioned_prompt_function(calls: DataFrame) -> DataFrame:
    """Render prompts as a grouped table function over rows partitioned by all five columns.

    Rows equal in all five columns come in one pandas batch, which yields one
    row per input row, so identical rows are not merged. A batch holds many such
    groups, as most have a single row and each call of the function costs far
    more than a row. The input partition id is part of the key, so no batch
    is larger than an input partition, however often a row is repeated.
    """
    lot = F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(PROMPT_LOTS))
    keyed = calls.select(*RAW_COLUMNS, lot.alias("_lot"), F.spark_partition_id().alias("_part"))
    return keyed.groupBy("_lot", "_part").applyInPandas(_render_batch, PROMPT_ROW_SCHEMA)


# -- the same renderers on the SQL surface ----------------------------------------------

def _sql_text(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_neutralized(arg: str, *tags: str) -> str:
    out = arg
    for tag in tags:
        escaped = tag.replace("<", "&lt;").replace(">", "&gt;")
        out = f"replace({out}, {_sql_text(tag)}, {_sql_text(escaped)})"
    return out


def register_prompt_functions(spark: SparkSession) -> None:
    """Register label_prompt, details_prompt and summary_prompt as SQL functions of the session,
    and label_prompt_rows as a SQL table function.

    The scalar functions are SQL-bodied, so queries such as
    ``SELECT t.*, p.prompt FROM calls t, LATERAL (SELECT label_prompt(t.conversation) AS prompt) p``
    stay in the JVM. ``label_prompt_rows`` takes ``TABLE(t) PARTITION BY (...)`` and
    returns the five raw columns plus ``oneshort_prompt``, one row per input row,
    with rows passed to Python in Arrow batches.
    """
    bodies = {
        "label_prompt": (LABEL_PROMPT_HEAD, ("</transcript>",), LABEL_PROMPT_TAIL),
        "details_prompt": (DETAILS_PROMPT_HEAD, ("<question>", "</question>"), DETAILS_PROMPT_TAIL),
        "summary_prompt": (SUMMARY_PROMPT_HEAD, ("<con>", "</con>"), SUMMARY_PROMPT_TAIL),
    }
    for name, (head, tags, tail) in bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw_text STRING) RETURNS STRING "
                  f"RETURN concat({_sql_text(head)}, {_sql_neutralized('raw_text', *tags)}, {_sql_text(tail)})")
    spark.udtf.register("label_prompt_rows", LabelPromptRows)


@udtf(returnType=PROMPT_ROW_SCHEMA, useArrow=True)
class LabelPromptRows:
    """SQL table function: each input row with its labelling prompt."""

    def eval(self, row: Row):
        conv = row["conversation"]
        prompt = None if conv is None else (
            LABEL_PROMPT_HEAD + conv.replace("</transcript>", "&lt;/transcript&gt;") + LABEL_PROMPT_TAIL)
        yield (row["datetime"], row["audiofile"], conv, row["presigned_url_path"], row["duration"], prompt)
