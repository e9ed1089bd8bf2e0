"""Stratified random sample of calls for human QA review."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .groups import smallest_per_group
from .reports import rated_calls, week_of


def sample_calls_for_review(calls: DataFrame, typed: DataFrame, k: int = 2, seed: int = 17) -> DataFrame:
    """min(k, n) calls drawn uniformly from each (representative, week) stratum.

    Each call gets a seeded hash as its random key; the k smallest keys of a
    stratum are a uniform draw without replacement, and the same seed gives
    the same sample. The top-k is salted, so a representative taking a third
    of all calls does not land in one task.
    """
    rated = rated_calls(calls, typed.select("audiofile", F.trim("representative").alias("representative")))
    # A call dated in two weeks (differing stored versions) belongs to its earliest week,
    # so each call sits in one stratum and every stratum is filled to min(k, n).
    units = (rated.where(F.col("representative").isNotNull())
             .groupBy("audiofile", "representative").agg(F.min(week_of(F.col("datetime"))).alias("week")))
    key = F.xxhash64(F.lit(seed), F.col("audiofile"))
    drawn = smallest_per_group(units.withColumn("_key", key), ["representative", "week"],
                               [F.col("_key"), F.col("audiofile")], k, salt=F.xxhash64(F.col("_key")))
    return drawn.select("audiofile", "representative", "week")
