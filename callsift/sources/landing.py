"""The landing area: landed CSV files, their manifest, parsing and type inference.

Each landing is one row holding the whole file text. Parsing runs per file
in native expressions: a record grammar splits the text into records (quoted
fields may hold commas, doubled quotes and line breaks), every record is
split into fields, and the whole file is checked before any of its records
is emitted, so a bad file yields no rows and no shuffle is needed to reject
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import utc_date
from ..schemas import RAW_COLUMNS

# One CSV field: a quoted field with doubled inner quotes, or an unquoted run.
# The possessive repeats run in a loop, so no text is too long or too quoted.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"\r\n]*+'
RECORD = r"(?:(?:" + FIELD + r"),)*+(?:" + FIELD + r")\r?\n"
FIELD_WITH_DELIMITER = r"(" + FIELD + r"),"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def current_landings(landed: DataFrame) -> DataFrame:
    """The latest landing of each file name (greatest landed_at, then file_id).

    The winner is found on the narrow columns with a partial aggregate, then
    the landings are semi-joined on file_id; a name landed many times is
    reduced map-side before the shuffle.
    """
    winners = (landed.groupBy("file_name")
               .agg(F.max(F.struct("landed_at", "file_id")).alias("w"))
               .select(F.col("w.file_id").alias("file_id")))
    return landed.join(winners, "file_id", "left_semi")


def landing_manifest(landed: DataFrame) -> DataFrame:
    """One row per file name: its latest landing's id, time and UTF-8 size, and landing count."""
    latest = F.max_by(F.struct("file_id", "landed_at", F.octet_length("content").cast("bigint").alias("size_bytes")),
                      F.struct("landed_at", "file_id"))
    return (landed.groupBy("file_name")
            .agg(latest.alias("w"), F.count(F.lit(1)).alias("landings"))
            .select("file_name", "w.file_id", "w.landed_at", "w.size_bytes", "landings"))


def _unquote(field: Column) -> Column:
    """Quoted field -> inner text with doubled quotes undone; unquoted empty -> NULL."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return (F.when(field.startswith('"'), inner)
            .when(field == "", F.lit(None).cast("string"))
            .otherwise(field))


def record_fields(record: Column) -> Column:
    body = F.regexp_replace(record, r"\r?\n$", "")
    return F.regexp_extract_all(F.concat(body, F.lit(",")), F.lit(FIELD_WITH_DELIMITER), 1)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df``'s columns once per row before later projections use them.

    Projections are normally collapsed into one, which would copy a costly
    expression (such as the whole-file record split) into every place a
    later lambda refers to it, once per array element. A generator between
    the two stops that: the one-element explode is cheap and keeps the
    columns as computed values.
    """
    return df.select(F.explode(F.array(F.struct(*[F.col(c) for c in df.columns]))).alias("_m")).select("_m.*")


def split_files(files: DataFrame) -> DataFrame:
    """Per landing: ``header`` (lower-cased, trimmed names), ``records`` (raw field
    arrays) and ``complete`` (the record grammar covered the whole text)."""
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    text = F.when(text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n")))
    staged = materialize(files.select("*", F.length(text).alias("_len"),
                                      F.regexp_extract_all(text, F.lit(RECORD), 0).alias("_recs")))
    covered = F.aggregate("_recs", F.lit(0).cast("bigint"), lambda acc, r: acc + F.length(r)) == F.col("_len")
    staged = materialize(staged.select("*", covered.alias("complete"),
                                       F.transform("_recs", record_fields).alias("_fields")))
    header = F.transform(F.get("_fields", 0), lambda h: F.lower(F.trim(F.coalesce(_unquote(h), F.lit("")))))
    records = F.slice("_fields", 2, F.greatest(F.size("_fields") - 1, F.lit(0)))
    return materialize(staged.select("*", header.alias("header"), records.alias("records"))
                       .drop("_recs", "_fields", "_len"))


def _position(header: Column, name: str) -> Column:
    return F.array_position(header, F.lit(name)).cast("int") - 1


def parse_landed_files(files: DataFrame) -> DataFrame:
    """Validate and type every landing; adds ``reject_reason`` (NULL for a good file)
    and ``rows`` (array of typed records)."""
    return check_records(split_files(files))


def check_records(split: DataFrame) -> DataFrame:
    """``parse_landed_files`` for records that are already split; each row is judged as a whole."""
    header = F.col("header")
    split = materialize(split.select("*", *[_position(header, c).alias(f"_pos_{c}") for c in RAW_COLUMNS]))
    header_ok = (F.size(header) == len(RAW_COLUMNS)) & (
        F.array_sort(header) == F.array_sort(F.array(*[F.lit(c) for c in RAW_COLUMNS])))
    pos = {c: F.col(f"_pos_{c}") for c in RAW_COLUMNS}

    def value(r: Column, c: str) -> Column:
        return _unquote(F.get(r, pos[c]))

    counts_ok = F.forall("records", lambda r: F.size(r) == len(RAW_COLUMNS))
    dates_ok = F.forall("records", lambda r: value(r, "datetime").isNull() | (
        value(r, "datetime").rlike(DATE_TEXT) & F.try_to_date(value(r, "datetime"), "yyyy-MM-dd").isNotNull()))
    durations_ok = F.forall("records", lambda r: value(r, "duration").isNull() | value(r, "duration").rlike(DECIMAL_TEXT))
    reason = (F.when(~F.col("complete"), F.lit("unparseable"))
              .when(~header_ok, F.lit("bad_header"))
              .when(~counts_ok, F.lit("field_count"))
              .when(~dates_ok, F.lit("bad_date"))
              .when(~durations_ok, F.lit("bad_duration")))
    typed = F.transform("records", lambda r: F.struct(
        F.try_to_date(value(r, "datetime"), "yyyy-MM-dd").alias("datetime"),
        value(r, "audiofile").alias("audiofile"),
        value(r, "conversation").alias("conversation"),
        value(r, "presigned_url_path").alias("presigned_url_path"),
        value(r, "duration").try_cast("double").alias("duration")))
    checked = materialize(split.select("*", reason.alias("reject_reason")))
    return checked.withColumn("rows", F.when(F.col("reject_reason").isNull(), typed))


def records_of(parsed: DataFrame, *extra: str) -> DataFrame:
    """Explode the typed records of accepted landings, with the landing's ``extra`` columns."""
    return (parsed.where(F.col("reject_reason").isNull())
            .select(*extra, F.explode("rows").alias("r"))
            .select("r.*", *extra))


def ingest_landed_csv(landed: DataFrame) -> DataFrame:
    """Typed raw call rows of every current landing that parses, with its file name."""
    parsed = parse_landed_files(current_landings(landed))
    return records_of(parsed, "file_name")


def rejected_files(landed: DataFrame) -> DataFrame:
    """Current landings that were refused, with the reason."""
    parsed = parse_landed_files(current_landings(landed))
    return parsed.where(F.col("reject_reason").isNotNull()).select("file_id", "file_name", "landed_at", "reject_reason")


def csv_infer_schema(landed: DataFrame) -> DataFrame:
    """Inferred type of each header column of each current landing."""
    split = split_files(current_landings(landed))
    fields = len(RAW_COLUMNS)
    usable = split.where(F.col("complete") & (F.size("header") == fields) & F.forall("records", lambda r: F.size(r) == fields))
    cols = usable.select("file_name", "records", F.posexplode("header").alias("i", "column_name"))
    values = F.filter(F.transform("records", lambda r: _unquote(F.get(r, F.col("i")))),
                      lambda v: v.isNotNull() & (v != ""))
    is_date = F.forall(values, lambda v: v.rlike(DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull())
    is_int = F.forall(values, lambda v: v.rlike(INTEGER_TEXT) & v.try_cast("int").isNotNull())
    is_double = F.forall(values, lambda v: v.rlike(DECIMAL_TEXT))
    kind = (F.when(F.size(values) == 0, F.lit("string"))
            .when(is_date, F.lit("date")).when(is_int, F.lit("int"))
            .when(is_double, F.lit("double")).otherwise(F.lit("string")))
    return cols.select("file_name", F.trim("column_name").alias("column_name"), kind.alias("inferred_type"))


def infer_folder_schema(landed: DataFrame) -> DataFrame:
    """One type per column over all current landings together, with the counts it rests on.

    Each file is reduced to five counts per column, and counts add up in any order, so
    neither the order of files nor that of their columns matters.
    """
    split = split_files(current_landings(landed))
    fields = len(RAW_COLUMNS)
    usable = split.where(F.col("complete") & (F.size("header") == fields) & F.forall("records", lambda r: F.size(r) == fields))
    columns = usable.select("records", F.posexplode("header").alias("i", "column_name"))
    values = F.filter(F.transform("records", lambda r: _unquote(F.get(r, F.col("i")))), lambda v: v.isNotNull() & (v != ""))
    columns = materialize(columns.select(F.trim("column_name").alias("column_name"), values.alias("found")))
    kinds = {
        "date": lambda v: v.rlike(DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull(),
        "int": lambda v: v.rlike(INTEGER_TEXT) & v.try_cast("int").isNotNull(),
        "double": lambda v: v.rlike(DECIMAL_TEXT),
    }
    totals = columns.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.size("found").cast("long")).alias("values"),
        *[F.sum(F.size(F.filter("found", of_kind)).cast("long")).alias(f"{kind}_values") for kind, of_kind in kinds.items()])
    inferred = F.coalesce(*[F.when((F.col("values") > 0) & (F.col(f"{kind}_values") == F.col("values")), F.lit(kind))
                            for kind in kinds], F.lit("string"))
    return totals.withColumn("inferred_type", inferred)


def late_landed_calls(landed: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Records whose file landed more than ``threshold_days`` after the call took place."""
    parsed = parse_landed_files(current_landings(landed))
    rows = records_of(parsed, "file_name", "landed_at")
    lag = F.datediff(utc_date(F.col("landed_at")), F.col("datetime"))
    return (rows.where(F.col("datetime").isNotNull())
            .select("file_name", "audiofile", "datetime", "landed_at", lag.alias("lag_days"))
            .where(F.col("lag_days") > threshold_days))


# The result of landing_manifest stated in SQL over the landed_files table.
LANDING_MANIFEST_SQL = """
SELECT file_name, file_id, landed_at, strlen(content) AS size_bytes, landings
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) AS rn,
             count(*) OVER (PARTITION BY file_name) AS landings
      FROM landed_files)
WHERE rn = 1
"""
