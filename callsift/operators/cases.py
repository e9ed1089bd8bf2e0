"""Cases: calls linked through shared claim or policy numbers, in chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import stored
from .claims import call_identifiers
from .components import connected_components


def claim_case_clusters(calls: DataFrame) -> DataFrame:
    """Connected components of the call / identifier graph: ``audiofile, case_id, case_size``.

    ``case_id`` is the smallest file name of the case. Calls and numbers are
    both nodes, so a policy named in millions of calls costs one edge per call
    rather than one per pair of calls. A call that names no number, or shares
    none, is a case of its own.
    """
    # "0" sorts before "1", so a component's smallest node is its smallest call.
    mentions = stored(call_identifiers(calls).where(F.col("audiofile").isNotNull())
                      .select(F.concat(F.lit("0"), "audiofile").alias("call"),
                              F.concat("all_claims", "all_policies").alias("numbers")), "case-calls")
    edges = (mentions.select("call", F.explode("numbers").alias("number"))
             .withColumn("number", F.concat(F.lit("1"), "number")))
    cases = connected_components(edges, "call", "number")
    members = stored(mentions.select("call").distinct()
                     .join(cases.withColumnRenamed("node", "call"), "call", "left")
                     .select(F.expr("substring(call, 2)").alias("audiofile"),
                             F.expr("substring(coalesce(component, call), 2)").alias("case_id")), "case-members")
    sizes = stored(members.groupBy("case_id").agg(F.count(F.lit(1)).alias("case_size")), "case-sizes")
    return members.join(sizes, "case_id").select("audiofile", "case_id", "case_size")
