"""Approximate aggregates with bounded error: quantiles, distinct counts, top claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .claims import call_identifiers
from .reports import week_of

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_duration_quantiles_by_day(calls: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-negative call duration per day."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (calls.where(F.col("datetime").isNotNull() & (F.col("duration") >= 0))
            .groupBy("datetime").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("datetime", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_claims_by_week(calls: DataFrame) -> DataFrame:
    """Estimated distinct claim numbers per week, with the exact row count.

    ``posexplode_outer`` keeps one row with position 0 or NULL per input row,
    so rows and distinct claims come from one aggregation.
    """
    ids = call_identifiers(calls).where(F.col("datetime").isNotNull())
    exploded = ids.select(week_of(F.col("datetime")).alias("week"),
                          F.posexplode_outer("all_claims").alias("pos", "claim"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("week").agg(
        F.count_if(first).alias("rows"),
        F.approx_count_distinct("claim", DISTINCT_RSD).alias("distinct_claims"))


def approx_top_claims(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` claim numbers mentioned in the most call rows.

    Counts are exact (a partial aggregation per claim, then a top-k that
    keeps only k rows per task), which is within any approximation bound.
    """
    mentions = call_identifiers(calls).select(F.explode("all_claims").alias("claim_number"))
    counts = mentions.groupBy("claim_number").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.orderBy(F.col("mentions").desc(), F.col("claim_number")).limit(k)
