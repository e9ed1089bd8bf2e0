"""Typed call-detail fields and the rules each answer breaks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ..schemas import (DETAIL_FCR_KEY, DETAIL_KEYS, DETAIL_NPS_KEY, DETAIL_QUALITY_KEY, DETAIL_TEXT_KEYS,
                       MISSING_ID_MARKERS, QUALITY_LEVELS)
from .jsonparse import json_status, strict_json
from .text import strip_ws

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"


def _path(key: str) -> str:
    return '$["' + key.replace('"', '\\"') + '"]'


# Output columns of the typed record, in order.
DETAIL_FIELD_NAMES = [name for _, name in DETAIL_KEYS] + ["violations"]


def with_typed_details(df: DataFrame, text_col: str) -> DataFrame:
    """Add the fifteen typed fields and ``violations`` of the JSON answer in ``text_col``.

    The answer is parsed once, then each key's member and its JSON type are
    read once into their own columns; the field rules read those columns, so
    no answer is parsed or walked more than once per key.
    """
    text = F.col(text_col)
    keys = [k for k, _ in DETAIL_KEYS]
    staged = df.withColumn("_v", strict_json(text))
    staged = staged.withColumn("_status", json_status(text, F.col("_v")))
    is_object = F.col("_status") == "object"
    staged = staged.withColumns({f"_m{i}": F.when(is_object, F.variant_get(F.col("_v"), _path(k), "variant"))
                                 for i, k in enumerate(keys)})
    staged = staged.withColumns({f"_t{i}": F.schema_of_variant(F.col(f"_m{i}")) for i in range(len(keys))})

    def member(key: str) -> tuple[Column, Column]:
        i = keys.index(key)
        return F.col(f"_m{i}"), F.col(f"_t{i}")

    cols = typed_detail_columns(member, F.col("_status"), text)
    scratch = ["_v", "_status"] + [f"_m{i}" for i in range(len(keys))] + [f"_t{i}" for i in range(len(keys))]
    return staged.withColumns(cols).drop(*scratch)


def typed_detail_columns(member: Callable[[str], tuple[Column, Column]], status: Column,
                         text: Column) -> dict[str, Column]:
    """Fifteen typed fields plus ``violations`` from a strictly parsed answer.

    ``member(key)`` gives the variant value at a top-level key and its JSON
    type, ``status`` the parse status of ``text``. Fields are read from
    exactly named top-level keys; a value of the wrong JSON type or outside
    its range leaves the field NULL and adds a violation.
    """
    is_object = status == "object"
    out: dict[str, Column] = {}
    problems: list[Column] = [
        F.when(status.isin("invalid", "null_input"), F.lit("not_parsed")),
        F.when(status == "not_object", F.lit("not_object")),
    ]

    def flag(kind: str, key: str, cond: Column) -> None:
        problems.append(F.when(is_object & cond, F.lit(f"{kind}:{key}")))

    for key, name in DETAIL_TEXT_KEYS:
        v, typ = member(key)
        flag("missing", key, typ.isNull())
        flag("type", key, typ.isNotNull() & (typ != "STRING"))
        value = F.when(typ == "STRING", F.variant_get(v, "$", "string"))
        if name in ("claim_number", "policy_number"):
            value = F.when(~value.isin(MISSING_ID_MARKERS), value)
        out[name] = value

    key, name = DETAIL_FCR_KEY
    v, typ = member(key)
    number = F.when(typ.rlike(_NUMBER_TYPES), F.variant_get(v, "$", "double"))
    in_range = number.between(0.01, 0.99)
    flag("missing", key, typ.isNull())
    flag("type", key, typ.isNotNull() & ~typ.rlike(_NUMBER_TYPES))
    flag("range", key, number.isNotNull() & ~in_range)
    out[name] = F.when(in_range, number)

    key, name = DETAIL_QUALITY_KEY
    v, typ = member(key)
    raw = F.lower(strip_ws(F.when(typ == "STRING", F.variant_get(v, "$", "string"))))
    level = F.lit(None).cast("string")
    for q in reversed(QUALITY_LEVELS):
        level = F.when(raw == q.lower(), F.lit(q)).otherwise(level)
    flag("missing", key, typ.isNull())
    flag("type", key, typ.isNotNull() & (typ != "STRING"))
    flag("range", key, (typ == "STRING") & level.isNull())
    out[name] = level

    key, name = DETAIL_NPS_KEY
    v, typ = member(key)
    # The variant normalises 85.0 to an integral decimal, so the literal
    # itself must also be written without a fraction or exponent.
    literal = F.get_json_object(text, "$['" + key + "']")
    is_int = typ.rlike(_INTEGER_TYPES) & F.coalesce(literal.rlike(r"^-?[0-9]+$"), F.lit(False))
    integer = F.when(is_int, F.try_variant_get(v, "$", "decimal(38,0)"))
    ok = integer.between(10, 100)
    flag("missing", key, typ.isNull())
    flag("type", key, typ.isNotNull() & ~is_int)
    flag("range", key, is_int & ~F.coalesce(ok, F.lit(False)))
    out[name] = F.when(ok, integer.cast("int"))

    out["violations"] = F.array_sort(F.filter(F.array(*problems), lambda x: x.isNotNull()))
    return out
