"""Secret scans over every version of every file, each distinct text read once per rule version.

A ledger under a folder of yours names each scanned text (blob) by its SHA-256
and holds, per rule and rule version, where its secrets are. A run scans only the
pairs of blob and rule version that the ledger lacks and appends them; findings
are then joined back to every path and version whose content is that blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import stored


@dataclass(frozen=True)
class SecretRule:
    """A Java pattern whose matches count when ``group`` has ``min_chars`` characters or more.

    Raise ``version`` with every change, so that texts already scanned are scanned again.
    """

    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    version: int = 1


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               6, group=2),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    # Shorter runs could never match, and leaving them out spares a match for every "a" of the text.
    SecretRule("hex", "[0-9a-f]{24,}", 24),
)

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def _spans(text: Column, rule: SecretRule) -> Column:
    """Where the rule matches, in code points with exclusive ends, leftmost first without overlap.

    Splitting at the pattern gives what lies between the matches, so running sums
    of both lengths are the positions.
    """
    pattern = F.lit(rule.pattern)
    # Java drops nothing from a split with limit -1: there is one more piece than matches.
    between = F.transform(F.split(text, rule.pattern, -1), lambda piece: F.length(piece))
    matched = F.transform(F.regexp_extract_all(text, pattern, 0), lambda match: F.length(match))
    counted = F.transform(F.regexp_extract_all(text, pattern, rule.group), lambda match: F.length(match))
    steps = F.arrays_zip(between.alias("gap"), matched.alias("size"), counted.alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        found = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["counted"] >= rule.min_chars, F.concat(state["spans"], found))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(steps, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(start["spans"])


def _read_ledger(spark: SparkSession, ledger: str, rules: tuple[SecretRule, ...]) -> DataFrame:
    """The ledger's rows for these rule versions; none where the folder isn't there yet."""
    try:
        rows = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)
    return rows.where(F.concat_ws("@", "kind", "version").isin([_name(rule) for rule in rules]))


def _name(rule: SecretRule) -> str:
    return f"{rule.kind}@{rule.version}"


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: str, text: str = "text",
                rules: tuple[SecretRule, ...] = RULES) -> None:
    """Scan each distinct text by the rule versions it has not met, and append the results to the ledger.

    NULL texts count as empty. A run that stops before its write leaves the ledger
    as it was; two runs at once may both scan a text, which adds equal rows.
    """
    done = (_read_ledger(versions.sparkSession, ledger, rules)
            .groupBy("blob").agg(F.collect_set(F.concat_ws("@", "kind", "version")).alias("done")))
    blobs = (versions.select(_blob(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .dropDuplicates(["blob"]).join(done, "blob", "left")
             .withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
             .where(F.size("done") < len(rules)))
    scans = [F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                      F.when(~F.array_contains("done", _name(rule)), _spans(F.col("text"), rule)).alias("spans"))
             for rule in rules]
    (blobs.select("blob", F.explode(F.array(*scans)).alias("scan")).select("blob", "scan.*")
     .where(F.col("spans").isNotNull()).write.mode("append").parquet(ledger))


def _findings(spark: SparkSession, ledger: str, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(blob, secrets)`` for each text with a secret; ordered by start, then as the rules are listed."""
    order = F.array_position(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("kind"))
    spans = (_read_ledger(spark, ledger, rules)
             .select("blob", "kind", order.alias("nth"), F.explode("spans").alias("span")))
    secrets = F.sort_array(F.collect_set(F.struct("span.start", "nth", "span.end", "kind")))
    return stored(spans.groupBy("blob").agg(secrets.alias("secrets"))
                  .withColumn("secrets", F.transform("secrets", lambda s: F.struct(s["kind"].alias("kind"),
                                                     s["start"].alias("start"), s["end"].alias("end")))), "secrets")


def find_secrets(versions: DataFrame, ledger: str, text: str = "text",
                 rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``versions`` with ``blob`` and ``secrets`` in place of the text, after scanning what is unseen.

    ``secrets`` is an array of kind, start and end in code points, empty where there
    is none. Every input row gets its own row, repeated rows and NULL keys included;
    columns already called ``blob`` or ``secrets`` are replaced.
    """
    scan_unseen(versions, ledger, text, rules)
    paths = versions.withColumn("blob", _blob(text)).drop(text, "secrets")
    found = paths.join(_findings(versions.sparkSession, ledger, rules), "blob", "left")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.withColumn("secrets", F.coalesce("secrets", none))


def redact_secrets(docs: DataFrame, ledger: str, text: str = "text", mark: str = "[secret]",
                   rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``, overlapping ones together.

    All rows and columns stay as they are otherwise, NULL texts included.
    """
    scan_unseen(docs, ledger, text, rules)
    found = _findings(docs.sparkSession, ledger, rules).select(F.col("blob").alias("_blob"), F.col("secrets").alias("_secrets"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, secret: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, secret["start"] - state["at"])
        return F.struct(F.greatest(state["at"], secret["end"]).alias("at"),
                        F.when((secret["start"] < state["at"]), state["parts"])
                        .otherwise(F.concat(state["parts"], F.array(before, F.lit(mark)))).alias("parts"))

    redacted = F.aggregate("_secrets", start, cut, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(F.col(text), state["at"] + 1, F.length(text))))
    joined = docs.withColumn("_blob", _blob(text)).join(found, "_blob", "left")
    return (joined.withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(redacted))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
