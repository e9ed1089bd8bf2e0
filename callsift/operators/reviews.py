"""Human QA reviews: current review per call, disagreements, and model agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ..functions.text import strip_ws
from ..schemas import QUALITY_LEVELS


def normalize_quality(col: Column) -> Column:
    """Good, Average or Poor after trimming and ignoring case; anything else NULL."""
    low = F.lower(strip_ws(col))
    out = F.lit(None).cast("string")
    for q in reversed(QUALITY_LEVELS):
        out = F.when(low == q.lower(), F.lit(q)).otherwise(out)
    return out


def qa_review_latest(reviews: DataFrame) -> DataFrame:
    """One current review per call (latest reviewed_at, then greatest review_id)."""
    winner = F.max_by(F.struct("review_id", "reviewer", "call_quality", "resolved", "promoter_score"),
                      F.struct("reviewed_at", "review_id"))
    return (reviews.groupBy("audiofile")
            .agg(winner.alias("w"), F.count(F.lit(1)).alias("reviews"))
            .select("audiofile", "w.review_id", "w.reviewer",
                    normalize_quality(F.col("w.call_quality")).alias("call_quality"),
                    "w.resolved", "w.promoter_score", "reviews"))


def reviewer_disagreements(reviews: DataFrame) -> DataFrame:
    """Calls reviewed twice or more whose reviewers disagree on quality or resolution."""
    return (reviews.groupBy("audiofile")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.array_sort(F.collect_set(normalize_quality(F.col("call_quality")))).alias("qualities"),
                 F.array_sort(F.collect_set("resolved")).alias("resolved_values"))
            .where((F.col("reviews") >= 2)
                   & ((F.size("qualities") > 1) | (F.size("resolved_values") > 1))))


def qa_model_agreement(latest_reviews: DataFrame, typed: DataFrame) -> DataFrame:
    """Confusion matrix of human against model call quality, with each cell's share."""
    pairs = (latest_reviews.select("audiofile", F.col("call_quality").alias("human_quality"))
             .join(typed.select("audiofile", F.col("call_quality").alias("model_quality")), "audiofile")
             .where(F.col("human_quality").isNotNull() & F.col("model_quality").isNotNull()))
    cells = pairs.groupBy("human_quality", "model_quality").agg(F.count(F.lit(1)).alias("calls"))
    # At most nine cells, so a window over all of them is small.
    return cells.withColumn("share", F.col("calls") / F.sum("calls").over(Window.partitionBy()))


def fcr_bucket(col: Column) -> Column:
    """Tenth the score falls in: floor(score * 10) / 10."""
    return F.floor(col * 10) / 10.0


def fcr_calibration_buckets(latest_reviews: DataFrame, typed: DataFrame) -> DataFrame:
    """Model first-call-resolution score against human resolution labels, by tenth."""
    joined = (typed.where(F.col("first_call_resolution").isNotNull())
              .select("audiofile", "first_call_resolution")
              .join(latest_reviews.where(F.col("resolved").isNotNull()).select("audiofile", "resolved"), "audiofile"))
    return (joined.groupBy(fcr_bucket(F.col("first_call_resolution")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.avg("first_call_resolution").alias("mean_score"),
                 F.avg(F.col("resolved").cast("double")).alias("resolved_rate")))


_NORMALIZED_QUALITY_SQL = """
CASE lower(regexp_replace(call_quality, '^\\s+|\\s+$', '', 'g'))
  WHEN 'good' THEN 'Good' WHEN 'average' THEN 'Average' WHEN 'poor' THEN 'Poor' END
"""

# The result of qa_review_latest stated in SQL over the qa_reviews table.
QA_REVIEW_LATEST_SQL = f"""
SELECT audiofile, review_id, reviewer, quality AS call_quality, resolved, promoter_score, reviews
FROM (SELECT *, {_NORMALIZED_QUALITY_SQL} AS quality,
             row_number() OVER (PARTITION BY audiofile ORDER BY reviewed_at DESC, review_id DESC) AS rn,
             count(*) OVER (PARTITION BY audiofile) AS reviews
      FROM qa_reviews)
WHERE rn = 1
"""

# The result of reviewer_disagreements stated in SQL over the qa_reviews table.
REVIEWER_DISAGREEMENTS_SQL = f"""
WITH r AS (SELECT audiofile, {_NORMALIZED_QUALITY_SQL} AS quality, resolved FROM qa_reviews)
SELECT audiofile, count(*) AS reviews,
       coalesce(list_sort(list_distinct(list(quality) FILTER (WHERE quality IS NOT NULL))), []::VARCHAR[]) AS qualities,
       coalesce(list_sort(list_distinct(list(resolved) FILTER (WHERE resolved IS NOT NULL))), []::INTEGER[]) AS resolved_values
FROM r
GROUP BY audiofile
HAVING count(*) >= 2 AND (count(DISTINCT quality) > 1 OR count(DISTINCT resolved) > 1)
"""
