"""Changes to the stored call tables: merged landings, reviewers' corrections, and erasure of a policy's calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..schemas import DETAIL_NPS_KEY, DETAIL_QUALITY_KEY, FINAL_COLUMNS
from ..session import stored
from ..sources.catalog import TABLE_COLUMNS
from .bucketed_table import BucketedTable
from .pipeline import enrich_calls, label_calls, winning_records

# When a record landed, and its place in its file: the later one wins.
ORDER = ["landed_at", "file_id", "pos"]
FINAL = ("datetime date, audio_file_name string, audio_full_file_path string, raw_conversation string, prompted_conversation string, "
         "duration double, call_details variant, call_summary string, call_sentiment double, reponse_given double")


def _schema(spark: SparkSession, columns: str):
    return spark.createDataFrame([], columns).schema


def final_table(spark: SparkSession, root: str, merged: bool = False) -> BucketedTable:
    """The final table, by audio file name; a ``merged`` one also keeps when each row's record landed."""
    columns = FINAL + (", landed_at timestamp, file_id long, pos int" if merged else "")
    return BucketedTable(spark, root, _schema(spark, columns), ["audio_file_name", "raw_conversation"])


def call_table(spark: SparkSession, root: str, name: str) -> BucketedTable:
    """The raw or labelled table, by audio file name."""
    return BucketedTable(spark, root, _schema(spark, TABLE_COLUMNS[name]), ["audiofile", "conversation"])


def merge_landings(table: BucketedTable, landed: DataFrame, model) -> list[int]:
    """Merge landed files into a ``merged`` final table: one row per audio file name, from the record that landed last.

    Merging a file twice, or files in another order, gives the same table.
    """
    winners = stored(winning_records(landed), "winning-records")
    calls = enrich_calls(label_calls(winners, model), model)
    new = stored(calls.join(winners.select(F.col("audiofile").alias("audio_file_name"), *ORDER), "audio_file_name"), "merged-calls")

    def merge(held: DataFrame) -> DataFrame:
        both = held.unionByName(new)
        last = F.max_by(F.struct(*both.columns), F.struct(*ORDER))
        return both.groupBy("audio_file_name").agg(last.alias("last")).select("last.*")

    return table.change(new, merge)


def renew_answers(table: BucketedTable, answered: DataFrame, model, name: str | None = None) -> list[int]:
    """Enrich the calls named in ``answered`` (audiofile) once more, after new answers came in."""
    if table.rows().isEmpty():
        return []
    names = answered.select(F.col("audiofile").alias("audio_file_name")).where("audio_file_name IS NOT NULL").distinct()

    def renew(held: DataFrame) -> DataFrame:
        extra = [c for c in held.columns if c not in FINAL_COLUMNS]
        stale = held.join(names, "audio_file_name", "left_semi")
        raw = stale.select("datetime", F.col("audio_file_name").alias("audiofile"), F.col("raw_conversation").alias("conversation"),
                           F.col("audio_full_file_path").alias("presigned_url_path"), "duration")
        calls = enrich_calls(label_calls(raw, model), model)
        if extra:
            calls = calls.join(stale.select("audio_file_name", *extra), "audio_file_name")
        return held.join(names, "audio_file_name", "left_anti").unionByName(calls)

    return table.change(names.withColumn("raw_conversation", F.lit(None).cast("string")), renew, name)


def correct_by_reviews(table: BucketedTable, reviews: DataFrame) -> list[int]:
    """Put the reviewers' call quality and promoter score in place of the model's, in all rows of each reviewed call.

    ``reviews`` has one row per audiofile. Only details that are a JSON object change,
    and of them only these two keys; a missing quality or a score outside 10 to 100 corrects nothing.
    """
    score = F.col("promoter_score").cast("int")
    verdicts = stored(reviews.select(F.col("audiofile").alias("audio_file_name"), F.col("call_quality").alias("_quality"),
                                     F.when(score.between(10, 100), score).alias("_score")), "verdicts")

    def correct(held: DataFrame) -> DataFrame:
        details = F.when(F.schema_of_variant("call_details").startswith("OBJECT<"),
                         F.variant_get("call_details", "$", "map<string,variant>"))
        reviewed = held.join(verdicts, "audio_file_name", "left").withColumn("_details", details)
        for (key, _), column in ((DETAIL_QUALITY_KEY, "_quality"), (DETAIL_NPS_KEY, "_score")):
            reviewed = reviewed.withColumn("_details", F.when(F.col(column).isNotNull(), _with_key("_details", key, column))
                                           .otherwise(F.col("_details")))
        changed = F.col("_details").isNotNull() & (F.col("_quality").isNotNull() | F.col("_score").isNotNull())
        return reviewed.withColumn("call_details", F.when(changed, F.to_variant_object("_details")).otherwise(F.col("call_details")))

    return table.change(verdicts.withColumn("raw_conversation", F.lit(None).cast("string")), correct)


def _with_key(fields: str, key: str, value: str) -> Column:
    others = F.map_filter(fields, lambda name, _: name != key)
    return F.map_concat(others, F.create_map(F.lit(key), F.col(value).cast("variant")))


def mentions_policy(text: Column, policy: str) -> Column:
    """Whether the policy's digits are spoken, with blanks or hyphens between them at most, and not as a claim number."""
    digits = "[ -]*".join(c for c in policy if c in "0123456789")
    # The claim prefix is part of the match, so a match without it is a policy.
    found = F.regexp_extract_all(text, F.lit(f"((?i:CLM)[ -]*)?(?<![0-9]){digits}(?![0-9])"), F.lit(1))
    return F.coalesce(F.exists(found, lambda prefix: prefix == ""), F.lit(False))


def erase_policy(tables: dict[str, BucketedTable], policy: str) -> None:
    """Take every call about a policy out of the ``raw``, ``labelled`` and ``final`` tables.

    A call goes with all its rows if one of its raw rows mentions the policy; a row
    without an audio file name goes if it mentions the policy itself. The raw table is
    changed last, as it tells which calls must go if the others have to be done again.
    """
    about = stored(tables["raw"].rows().where(mentions_policy(F.col("conversation"), policy))
                   .select("audiofile", "conversation").distinct(), "calls-to-erase")
    for name in ("final", "labelled", "raw"):
        file, text = tables[name].key

        def keep(held: DataFrame, file=file, text=text) -> DataFrame:
            named = about.select(F.col("audiofile").alias(file)).where(F.col(file).isNotNull()).distinct()
            return held.where(F.col(file).isNotNull() | ~mentions_policy(F.col(text), policy)).join(named, file, "left_anti")

        tables[name].change(about.select(F.col("audiofile").alias(file), F.col("conversation").alias(text)), keep)
