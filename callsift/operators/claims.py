"""Claim-centred analytics: history, conflicts, repeat calls and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.identifiers import NOT_FOUND, identifier_columns
from .groups import smallest_per_group
from .reviews import fcr_bucket

# A follow-up call counts as a repeat when it comes 1 to this many days later.
REPEAT_WINDOW_DAYS = 7


def call_identifiers(calls: DataFrame) -> DataFrame:
    ids = identifier_columns(F.col("conversation"))
    return calls.select("audiofile", "datetime", *[c.alias(n) for n, c in ids.items()])


def claim_resolution_time(outcomes: DataFrame) -> DataFrame:
    """Per claim: days and calls from its first call until one ended resolved, and whether it came up again later.

    ``outcomes`` are rows of ``call_outcomes``. Rows are reduced to one per claim and call,
    then to one per claim and day, so that a claim with very many calls is never one task's work.
    """
    resolved = F.when(F.col("outcome") == "resolved", F.col("datetime"))
    known = outcomes.where(F.col("audiofile").isNotNull() & F.col("datetime").isNotNull() & (F.col("claim_number") != NOT_FOUND))
    per_call = known.groupBy("claim_number", "audiofile").agg(
        F.min("datetime").alias("day"), F.max("datetime").alias("last"), F.min(resolved).alias("resolved"))
    claim = Window.partitionBy("claim_number")
    per_day = (per_call.groupBy("claim_number", "day")
               .agg(F.count("audiofile").alias("calls"), F.max("last").alias("last"), F.min("resolved").alias("resolved"))
               .withColumn("resolved", F.min("resolved").over(claim)))
    until = F.col("resolved").isNull() | (F.col("day") <= F.col("resolved"))
    return (per_day.groupBy("claim_number")
            .agg(F.min("day").alias("first_date"), F.min("resolved").alias("resolved_date"), F.max("last").alias("last_date"),
                 F.sum(F.when(until, F.col("calls"))).alias("calls_to_resolve"))
            .select("claim_number", "first_date", "resolved_date", F.datediff("resolved_date", "first_date").alias("days_to_resolve"),
                    "calls_to_resolve", F.coalesce(F.col("last_date") > F.col("resolved_date"), F.lit(False)).alias("reopened")))


def claim_call_history(calls: DataFrame) -> DataFrame:
    """Per claim number: calls and rows mentioning it, date range, policies seen with it."""
    mentions = (call_identifiers(calls)
                .select(F.explode("all_claims").alias("claim_number"), "audiofile", "datetime", "all_policies"))
    per_file = mentions.groupBy("claim_number", "audiofile").agg(
        F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    stats = per_file.groupBy("claim_number").agg(
        F.count("audiofile").alias("calls"), F.sum("rows").alias("rows"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))
    policies = (mentions.select("claim_number", F.explode("all_policies").alias("policy")).distinct()
                .groupBy("claim_number").agg(F.array_sort(F.collect_list("policy")).alias("policies")))
    return (stats.join(policies, "claim_number", "left")
            .select("claim_number", "calls", "rows", "first_date", "last_date",
                    F.coalesce("policies", F.array().cast("array<string>")).alias("policies")))


def claim_policy_conflicts(calls: DataFrame) -> DataFrame:
    """Claim numbers mentioned alongside two or more policy numbers."""
    return (claim_call_history(calls).where(F.size("policies") >= 2)
            .select("claim_number", "policies", "calls"))


def next_call_links(calls: DataFrame) -> DataFrame:
    """Each (audiofile, datetime, claim) call with the next call on the same claim.

    The next call has another audiofile and comes 1 to 7 days later; the
    earliest wins, then the smallest audiofile; NULL when there is none.
    Instead of pairing all calls of a claim (quadratic on a hot claim), each
    call probes the seven following dates through an equi-join against a
    per-(claim, date) summary holding that date's two smallest audiofiles;
    the summary side has one row per key, so the join cannot multiply rows.
    """
    ids = call_identifiers(calls)
    triples = (ids.where(F.col("audiofile").isNotNull() & F.col("datetime").isNotNull()
                         & (F.col("claim_number") != NOT_FOUND))
               .select("audiofile", "datetime", "claim_number").distinct())
    two_first = smallest_per_group(triples, ["claim_number", "datetime"], [F.col("audiofile")], 2,
                                   salt=F.xxhash64("audiofile"))
    per_day = (two_first.groupBy("claim_number", "datetime")
               .agg(F.array_sort(F.collect_list("audiofile")).alias("firsts"))
               .select(F.col("claim_number").alias("p_claim"), F.col("datetime").alias("p_date"), "firsts"))
    probes = triples.select("*", F.explode(F.sequence(F.lit(1), F.lit(REPEAT_WINDOW_DAYS))).alias("k"))
    probes = probes.withColumn("p_date", F.date_add("datetime", F.col("k")))
    hit = probes.join(per_day, (probes.claim_number == per_day.p_claim) & (probes.p_date == per_day.p_date))
    other = F.when(F.get("firsts", 0) != F.col("audiofile"), F.get("firsts", 0)).otherwise(F.get("firsts", 1))
    best = (hit.select("audiofile", "datetime", "claim_number", F.struct(F.col("k"), other.alias("next")).alias("c"))
            .where(F.col("c.next").isNotNull())
            .groupBy("audiofile", "datetime", "claim_number").agg(F.min("c").alias("c")))
    return (triples.join(best, ["audiofile", "datetime", "claim_number"], "left")
            .select("audiofile", "claim_number", "datetime",
                    F.col("c.next").alias("next_audiofile"), F.col("c.k").alias("days_to_next")))


def repeat_calls_same_claim(calls: DataFrame) -> DataFrame:
    """Calls followed within a week by another call about the same claim."""
    return next_call_links(calls).where(F.col("next_audiofile").isNotNull())


def fcr_model_vs_repeat(calls: DataFrame, typed: DataFrame) -> DataFrame:
    """Model first-call-resolution score against whether the caller rang again within a week."""
    repeats = (next_call_links(calls).groupBy("audiofile")
               .agg(F.max(F.col("next_audiofile").isNotNull()).alias("repeats")))
    scored = (typed.where(F.col("first_call_resolution").isNotNull())
              .select("audiofile", "first_call_resolution")
              .join(repeats, "audiofile"))
    return (scored.groupBy(fcr_bucket(F.col("first_call_resolution")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.avg(F.col("repeats").cast("double")).alias("repeat_rate")))


def duplicate_calls_report(calls: DataFrame) -> DataFrame:
    """Recording files stored more than once: rows, distinct versions and exact copies.

    A version is identified by a SHA-256 of its four other columns (NULL
    equal to NULL), so the long transcripts never enter the shuffle.
    """
    version = F.sha2(F.to_json(F.struct("datetime", "conversation", "presigned_url_path", "duration")), 256)
    per_version = (calls.where(F.col("audiofile").isNotNull())
                   .groupBy("audiofile", version.alias("version")).agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy("audiofile")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1)
            .select("audiofile", "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_copies")))


# Claim and policy numbers per transcript row, stated in SQL: leftmost or
# NotFound, and all distinct numbers in order of first appearance.
CALL_IDENTIFIERS_SQL = """
WITH m AS (SELECT audiofile, datetime,
                  coalesce(regexp_extract_all(conversation, 'CLM[0-9]+'), []::VARCHAR[]) AS c,
                  coalesce(regexp_extract_all(conversation, 'POL[0-9]+'), []::VARCHAR[]) AS p
           FROM call_transcripts)
SELECT audiofile, datetime,
       coalesce(c[1], 'NotFound') AS claim_number, coalesce(p[1], 'NotFound') AS policy_number,
       list_filter(c, lambda v, i: list_position(c, v) = i) AS all_claims,
       list_filter(p, lambda v, i: list_position(p, v) = i) AS all_policies
FROM m
"""

# The result of claim_call_history stated in SQL over the call_transcripts table.
CLAIM_CALL_HISTORY_SQL = f"""
WITH ids AS ({CALL_IDENTIFIERS_SQL}),
     mentions AS (SELECT unnest(all_claims) AS claim_number, audiofile, datetime, all_policies FROM ids)
SELECT claim_number, count(DISTINCT audiofile) AS calls, count(*) AS rows,
       min(datetime) AS first_date, max(datetime) AS last_date,
       list_sort(list_distinct(flatten(list(all_policies)))) AS policies
FROM mentions
GROUP BY claim_number
"""

# The result of claim_policy_conflicts stated in SQL over the call_transcripts table.
CLAIM_POLICY_CONFLICTS_SQL = f"""
SELECT claim_number, policies, calls FROM ({CLAIM_CALL_HISTORY_SQL}) WHERE len(policies) >= 2
"""

# The result of repeat_calls_same_claim stated in SQL over the call_transcripts table,
# by pairing every two calls of a claim (fine for a check, quadratic on a hot claim).
REPEAT_CALLS_SAME_CLAIM_SQL = f"""
WITH calls AS (SELECT DISTINCT audiofile, datetime, claim_number FROM ({CALL_IDENTIFIERS_SQL})
               WHERE audiofile IS NOT NULL AND datetime IS NOT NULL AND claim_number <> 'NotFound'),
     pairs AS (SELECT a.audiofile, a.claim_number, a.datetime, b.audiofile AS next_audiofile,
                      b.datetime - a.datetime AS days,
                      row_number() OVER (PARTITION BY a.audiofile, a.claim_number, a.datetime
                                         ORDER BY b.datetime, b.audiofile) AS rn
               FROM calls a JOIN calls b
                 ON a.claim_number = b.claim_number AND a.audiofile <> b.audiofile
                AND b.datetime - a.datetime BETWEEN 1 AND 7)
SELECT audiofile, claim_number, datetime, next_audiofile, CAST(days AS INTEGER) AS days_to_next
FROM pairs WHERE rn = 1
"""

# The result of duplicate_calls_report stated in SQL over the call_transcripts table.
DUPLICATE_CALLS_REPORT_SQL = """
WITH v AS (SELECT audiofile, count(*) AS versions
           FROM (SELECT DISTINCT audiofile, datetime, conversation, presigned_url_path, duration
                 FROM call_transcripts WHERE audiofile IS NOT NULL)
           GROUP BY audiofile),
     r AS (SELECT audiofile, count(*) AS rows FROM call_transcripts WHERE audiofile IS NOT NULL GROUP BY audiofile)
SELECT r.audiofile, r.rows, v.versions, r.rows - v.versions AS exact_copies
FROM r JOIN v USING (audiofile)
WHERE r.rows > 1
"""
