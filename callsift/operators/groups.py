"""Skew-safe per-group helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

# Sub-groups a hot key is split into before its final top-k.
DEFAULT_SALT_BUCKETS = 64


def smallest_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                       salt: Column, salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The ``k`` first rows of each group by ``order``, without one task per hot group.

    First the top ``k`` is taken within (group, salt bucket), so a key that
    holds a third of all rows is sorted by ``salt_buckets`` tasks; then the
    final top ``k`` is taken over at most ``k * salt_buckets`` survivors.
    The k smallest of a group are always among the k smallest of its buckets,
    so the result is exact.
    """
    bucket = F.pmod(salt, F.lit(salt_buckets))
    first = (df.withColumn("_bucket", bucket)
             .withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
             .where(F.col("_rn") <= k))
    return (first.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .where(F.col("_rn") <= k)
            .drop("_bucket", "_rn"))
