"""Operators checked against brute-force versions on small rows built here and on the odd tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from callsift import queries as Q
from callsift.functions.lexicon import Lexicon, count_phrases
from callsift.operators import groups, rules
from callsift.sources import landing

from helpers import rows_of

# -- identifiers, cases ----------------------------------------------------------


def _ids(text):
    if text is None:
        return [], []
    uniq = lambda xs: list(dict.fromkeys(xs))
    return uniq(re.findall(r"CLM[0-9]+", text)), uniq(re.findall(r"POL[0-9]+", text))


def _components(rows):
    """Union-find over audiofile nodes linked by shared numbers."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for audiofile, text in rows:
        if audiofile is None:
            continue
        parent.setdefault(audiofile, audiofile)
        claims, policies = _ids(text)
        for num in claims + policies:
            if num in owner:
                a, b = find(owner[num]), find(audiofile)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[num] = audiofile
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    return sorted((n, min(ms), len(ms)) for ms in members.values() for n in ms)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_case_clusters_match_union_find(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    raw = spark.read.parquet(f"{folder}/call_transcripts.parquet").select("audiofile", "conversation").collect()
    assert rows_of(Q.claim_case_clusters(spark, folder)) == _components(raw)


def test_case_clusters_follow_long_chains(spark):
    # Made-up calls: call i shares a number with call i + 1 only, a chain of 40.
    rows = [(dt.date(2026, 1, 1), f"c{i:03d}", f"about CLM{i} and CLM{i + 1}", None, 1.0) for i in range(40)]
    rows.append((dt.date(2026, 1, 1), "lonely", "no numbers here", None, 1.0))
    calls = spark.createDataFrame(rows, "datetime date, audiofile string, conversation string, "
                                        "presigned_url_path string, duration double")
    from callsift.operators.cases import claim_case_clusters
    got = {r["audiofile"]: (r["case_id"], r["case_size"]) for r in claim_case_clusters(calls).collect()}
    assert got["lonely"] == ("lonely", 1)
    assert {v for k, v in got.items() if k != "lonely"} == {("c000", 40)}


# -- cue-phrase counting -----------------------------------------------------------

def _brute_count(text, phrase):
    n, i = 0, 0
    while True:
        j = text.find(phrase, i)
        if j < 0:
            return n
        left_ok = j == 0 or not text[j - 1].isalnum()
        end = j + len(phrase)
        right_ok = end == len(text) or not text[end].isalnum()
        if left_ok and right_ok:
            n += 1
            i = end
        else:
            i = j + 1


def test_phrase_count_matches_brute_force(spark):
    phrases = ["thank you", "thank", "you", "not happy", "happy", "a.b", "sorted"]
    texts = ["thank you thank you", "Happy? not happy, happy!", "thankyou you", "a.b a.bc xa.b",
             "", "sorted unsorted sorted.", "you you  you", "épée you café", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(count_phrases(F.col("t"), sorted(phrases, key=lambda p: (-len(p), p)))).collect()]
    want = [None if t is None else sum(_brute_count(t, p) for p in phrases) for t in texts]
    assert got == want


def test_phrase_count_without_overlap_uses_one_scan(spark):
    phrases = ["refund", "claim form"]
    texts = ["refund the refund", "claim form, claim forms", "refunded"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(count_phrases(F.col("t"), phrases)).collect()]
    assert got == [sum(_brute_count(t, p) for p in phrases) for t in texts]


def test_first_label_prefers_leftmost_then_longest(spark):
    lex = Lexicon.from_entries([("intent", "claim status", "Claim Status"),
                                ("intent", "claim", "New Claim"),
                                ("intent", "bill", "Billing Question")])
    df = spark.createDataFrame([("my bill and claim status",), ("claim status please",), ("nothing",)], "t string")
    label, _ = lex.first_label(F.col("t"), "intent")
    assert [r[0] for r in df.select(label).collect()] == ["Billing Question", "Claim Status", None]


# -- skew-safe top-k -----------------------------------------------------------------

def test_smallest_per_group_with_hot_key(spark):
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in (7, 3, 9)] + [("one", 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted(tuple(r) for r in groups.smallest_per_group(
        df, ["g"], [F.col("v")], 3, salt=F.xxhash64("v"), salt_buckets=16).collect())
    assert got == sorted([("hot", 0), ("hot", 1), ("hot", 2), ("cold", 3), ("cold", 7), ("cold", 9), ("one", 1)])


# -- transcript shape and labelling ----------------------------------------------------

def test_turn_stats_edge_rows(spark):
    texts = [None, "", "Representative: Ann\r\nCustomer: Bo\r\n\r\nAnn: hi", "  \n one two\tthree \n"]
    calls = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], "audiofile string, conversation string")
    got = [tuple(r)[1:] for r in rules.transcript_turn_stats(calls).orderBy("audiofile").collect()]
    assert got == [(None, None, None, None), (0, 0, 0, False), (len(texts[2]), 3, 6, True), (len(texts[3]), 1, 3, False)]


def test_label_speakers_rewrites_tagged_turns(spark):
    # Made-up call for the test.
    text = ("Agent: Thank you for calling, this is Jordan speaking.\n"
            "Caller: Hi, my name is Vera Fenwick.\n"
            "Agent: How can I help?\n")
    calls = spark.createDataFrame([("a", text), ("b", None)], "audiofile string, conversation string")
    got = {r["audiofile"]: r for r in rules.label_speakers(calls).collect()}
    assert got["a"]["representative"] == "Jordan"
    assert got["a"]["customer"] == "Vera Fenwick"
    assert got["a"]["labelled_text"].splitlines() == [
        "Representative: Jordan", "Customer: Vera Fenwick", "",
        "Jordan: Thank you for calling, this is Jordan speaking.",
        "Vera: Hi, my name is Vera Fenwick.", "Jordan: How can I help?"]
    assert got["b"]["labelled_text"] is None


# -- landed CSV files ------------------------------------------------------------------

def _csv(rows, header=("datetime", "audiofile", "conversation", "presigned_url_path", "duration"),
         line_end="\n", final_break=True):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=line_end)
    w.writerow(header)
    for r in rows:
        w.writerow(r)
    text = buf.getvalue()
    return text if final_break else text[: -len(line_end)]


def test_landed_csv_round_trip(spark):
    good = [("2026-01-02", "a.mp3", 'He said "hi", then\nleft', "s3://x/a", "12.5"),
            ("2026-01-03", "b.mp3", "plain", "", "0"),
            ("2026-01-03", "b.mp3", "plain", "", "0")]
    reordered = _csv([("c.mp3", "3.25", "2026-02-01", "x,y", "u")],
                     header=(" AudioFile", "duration", "DATETIME ", "conversation", "presigned_url_path"),
                     line_end="\r\n", final_break=False)
    files = [
        (1, "good.csv", dt.datetime(2026, 1, 5), "﻿" + _csv(good)),
        (2, "reordered.csv", dt.datetime(2026, 2, 2), reordered),
        (3, "bad_date.csv", dt.datetime(2026, 2, 2), _csv([("2026-02-30", "d.mp3", "t", "u", "1")])),
        (4, "bad_header.csv", dt.datetime(2026, 2, 2), _csv([("x", "y")], header=("a", "b"))),
        (5, "short_row.csv", dt.datetime(2026, 2, 2), _csv([("2026-02-01", "e.mp3", "t", "u")])),
        (6, "bad_duration.csv", dt.datetime(2026, 2, 2), _csv([("2026-02-01", "f.mp3", "t", "u", "1e3")])),
        (7, "good.csv", dt.datetime(2026, 1, 1), _csv([("2026-01-01", "old.mp3", "stale", "u", "1")])),
    ]
    landed = spark.createDataFrame(files, "file_id bigint, file_name string, landed_at timestamp, content string")
    got = sorted(tuple(r) for r in landing.ingest_landed_csv(landed).collect())
    want = sorted([
        (dt.date(2026, 1, 2), "a.mp3", 'He said "hi", then\nleft', "s3://x/a", 12.5, "good.csv"),
        (dt.date(2026, 1, 3), "b.mp3", "plain", None, 0.0, "good.csv"),
        (dt.date(2026, 1, 3), "b.mp3", "plain", None, 0.0, "good.csv"),
        (dt.date(2026, 2, 1), "c.mp3", "x,y", "u", 3.25, "reordered.csv"),
    ])
    assert got == want
    reasons = {r["file_name"]: r["reject_reason"] for r in landing.rejected_files(landed).collect()}
    assert set(reasons) == {"bad_date.csv", "bad_header.csv", "short_row.csv", "bad_duration.csv"}


def test_quoted_empty_field_is_empty_string(spark):
    content = 'datetime,audiofile,conversation,presigned_url_path,duration\n2026-01-01,a.mp3,"",,1\n'
    landed = spark.createDataFrame([(1, "f.csv", dt.datetime(2026, 1, 2), content)],
                                   "file_id bigint, file_name string, landed_at timestamp, content string")
    (row,) = landing.ingest_landed_csv(landed).collect()
    assert row["conversation"] == "" and row["presigned_url_path"] is None


# -- sampling and approximate aggregates -------------------------------------------------

def test_sample_is_stratified_and_repeatable(spark, small_dir):
    a = rows_of(Q.sample_calls_for_review(spark, small_dir))
    b = rows_of(Q.sample_calls_for_review(spark, small_dir))
    assert a == b and a
    per_stratum = Counter((rep, week) for _, rep, week in a)
    assert max(per_stratum.values()) <= 2
    assert len({f for f, _, _ in a}) == len(a)


def test_approx_top_claims_within_bounds(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/call_transcripts.parquet").select("conversation").collect()
    exact = Counter(c for (t,) in raw for c in _ids(t)[0])
    total = sum(exact.values())
    got = {r["claim_number"]: r["mentions"] for r in Q.approx_top_claims(spark, small_dir).collect()}
    assert len(got) == min(20, len(exact))
    for claim, m in got.items():
        assert abs(m - exact[claim]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert all(c in got for c, n in exact.items() if n > twentieth + 0.002 * total)


def test_approx_distinct_claims_within_five_percent(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/call_transcripts.parquet").select("datetime", "conversation").collect()
    weeks = defaultdict(set)
    rows = Counter()
    for d, t in raw:
        if d is None:
            continue
        monday = d - dt.timedelta(days=d.weekday())
        rows[monday] += 1
        weeks[monday].update(_ids(t)[0])
    got = {r["week"]: (r["rows"], r["distinct_claims"]) for r in Q.approx_distinct_claims_by_week(spark, small_dir).collect()}
    assert set(got) == set(rows)
    for w, (n, d) in got.items():
        assert n == rows[w]
        assert abs(d - len(weeks[w])) <= 0.05 * len(weeks[w])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_quantiles_rank_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    raw = spark.read.parquet(f"{folder}/call_transcripts.parquet").select("datetime", "duration").collect()
    days = defaultdict(list)
    for d, v in raw:
        if d is not None and v is not None and v >= 0:
            days[d].append(v)
    got = Q.approx_duration_quantiles_by_day(spark, folder).collect()
    assert {r["datetime"] for r in got} == set(days)
    for r in got:
        vals = sorted(days[r["datetime"]])
        n = len(vals)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            # With few values no whole rank may lie within 0.01 n of q n; one rank of slack then.
            slack = max(0.01 * n, 1.0)
            assert lo - slack <= q * n <= hi + slack


def test_rejected_landings_are_the_complement_of_ingest(spark, odd_dir):
    landed = spark.read.parquet(f"{odd_dir}/landed_files.parquet")
    current = {r["file_name"] for r in landing.current_landings(landed).collect()}
    ingested = {r["file_name"] for r in landing.ingest_landed_csv(landed).select("file_name").distinct().collect()}
    rejected = {r["file_name"] for r in Q.rejected_landings(spark, odd_dir).collect()}
    assert not ingested & rejected
    assert ingested | rejected <= current


def test_sample_fills_every_stratum(spark, data_dir):
    from callsift.operators.answers import call_details_typed
    from callsift.operators.reports import week_of
    from callsift.operators.sampling import sample_calls_for_review
    for scale in ("odd", "sf0.01"):
        folder = f"{data_dir}/{scale}"
        calls = spark.read.parquet(f"{folder}/call_transcripts.parquet")
        typed = call_details_typed(spark.read.parquet(f"{folder}/model_answers.parquet"))
        units = (calls.where(F.col("audiofile").isNotNull() & F.col("datetime").isNotNull())
                 .join(typed.select("audiofile", F.trim("representative").alias("representative")), "audiofile")
                 .where(F.col("representative").isNotNull())
                 .groupBy("audiofile", "representative").agg(F.min(week_of(F.col("datetime"))).alias("week")))
        sizes = Counter((r["representative"], r["week"]) for r in units.collect())
        drawn = Counter((r["representative"], r["week"])
                        for r in sample_calls_for_review(calls, typed, k=2, seed=5).collect())
        assert drawn == Counter({s: min(2, n) for s, n in sizes.items()})
