"""The dashboard's call table: typed call details in columns of their own, laid out so that filters skip most of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.details import DETAIL_FIELD_NAMES, with_typed_details
from ..schemas import FINAL_COLUMNS, QUALITY_LEVELS

COPIED = [c for c in FINAL_COLUMNS if c not in ("call_details", "reponse_given")]
# Each of the filter columns is cut into up to 2 ** BITS ranges that hold about as many calls each.
BITS = 4


def dashboard_calls(calls: DataFrame) -> DataFrame:
    """Final-table rows with the fifteen call details as typed columns; bad or missing ones are NULL."""
    typed = with_typed_details(calls.withColumn("_details", F.to_json("call_details")), "_details")
    return typed.select(*COPIED, *[name for name in DETAIL_FIELD_NAMES if name != "violations"])


def write_for_filters(calls: DataFrame, path: str, files: int = 64, rows_per_group: int = 20_000) -> None:
    """Write the dashboard table so that a filter on date, intent, quality or score alone reads part of it.

    Rows are ordered by a curve through all four columns at once, in which calls that
    are close in each of them lie together. The least and greatest values that Parquet
    keeps per row group then rule most of them out.
    """
    keys = {"date": F.unix_date("datetime").cast("double"), "intent": _text_rank(F.col("call_intent")),
            "quality": F.array_position(F.array(*map(F.lit, QUALITY_LEVELS)), F.col("call_quality")).cast("double"),
            "score": F.col("net_promoter_score").cast("double")}
    steps = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    cuts = calls.agg(*[F.percentile_approx(key, steps).alias(name) for name, key in keys.items()]).first()
    # Where a value lies among its column's cuts; bit by bit, the four ranks make up the place on the curve.
    ranks = [_rank(key, sorted(set(cuts[name] or []))) for name, key in keys.items()]
    placed = calls.withColumn("_ranks", F.array(*ranks))
    place = sum((F.shiftleft(F.shiftright(F.get("_ranks", i), bit).bitwiseAND(1), bit * len(ranks) + i)
                 for i in range(len(ranks)) for bit in range(BITS)), F.lit(0))
    (placed.withColumn("_place", place).repartitionByRange(files, "_place", F.xxhash64("audio_file_name"))
     .sortWithinPartitions("_place").drop("_ranks", "_place")
     .write.option("parquet.block.row.count.limit", rows_per_group).parquet(path))


def _rank(key: Column, cuts: list[float]) -> Column:
    """From 0 to 2 ** BITS - 1, also where repeated values leave few cuts; NULL counts as lowest."""
    above = sum(((F.coalesce(key, F.lit(-1.0)) > cut).cast("int") for cut in cuts), F.lit(0))
    return F.floor(above * 2 ** BITS / (len(cuts) + 1)).cast("int")


def _text_rank(text: Column) -> Column:
    """A number that grows with the text's first five bytes."""
    return F.conv(F.rpad(F.hex(F.substring(text.cast("binary"), 1, 5)), 10, "0"), 16, 10).cast("double")
