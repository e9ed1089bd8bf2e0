"""Claim and policy numbers spoken in a call.

A claim number is ``CLM`` followed by one or more ASCII digits (all digits
that follow are taken); a policy number is the same with ``POL``. Matching is
case-sensitive: lower-case, dashed or spaced forms are not identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CLAIM_PATTERN = r"CLM[0-9]+"
POLICY_PATTERN = r"POL[0-9]+"
ANY_ID_PATTERN = r"(?:CLM|POL)[0-9]+"
NOT_FOUND = "NotFound"

def _empty() -> Column:
    return F.array().cast("array<string>")


def all_matches(text: Column, pattern: str) -> Column:
    """Distinct matches in order of first appearance; empty for NULL text."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))
    return F.coalesce(found, _empty())


def first_or_not_found(ids: Column) -> Column:
    return F.coalesce(F.get(ids, 0), F.lit(NOT_FOUND))


def identifier_columns(text: Column) -> dict[str, Column]:
    claims = all_matches(text, CLAIM_PATTERN)
    policies = all_matches(text, POLICY_PATTERN)
    return {
        "claim_number": first_or_not_found(claims),
        "policy_number": first_or_not_found(policies),
        "all_claims": claims,
        "all_policies": policies,
    }


def count_ids(text: Column) -> Column:
    """Number of claim and policy number occurrences (repeats counted)."""
    return F.regexp_count(text, F.lit(ANY_ID_PATTERN))
