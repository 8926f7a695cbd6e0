"""Column helpers shared by the jobs. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

# A decimal number with a dot separator: optional sign, digits, optional
# fraction, optional exponent. ``1,50``, ``R$ 9.90`` and ``12.3.4`` are not.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exactly 44 ASCII digits: a plain access key.
ACCESS_KEY_PATTERN = r"\A[0-9]{44}\z"


def xml_text(*candidates: Column) -> Column:
    """Text of the first candidate element that is present.

    Absent elements are NULL after parsing and empty ones are ``''``. The first
    present candidate wins even when it is empty (then the result is NULL);
    no candidate present gives ``N/A``.
    """
    expr = F.lit(NOT_AVAILABLE)
    for cand in reversed(candidates):
        expr = F.when(cand.isNotNull(), F.nullif(cand, F.lit(""))).otherwise(expr)
    return expr


def xml_number(raw: Column, gate: Column | None = None) -> Column:
    """Number in an element, 0.0 when absent (or when ``gate`` is false)."""
    value = F.when(raw.isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.trim(raw).try_cast("double"), F.lit(0.0))
    )
    if gate is not None:
        value = F.when(gate, value).otherwise(F.lit(0.0))
    return value


def bad_number(raw: Column, gate: Column | None = None) -> Column:
    """True when a value that is read is present but is not a number."""
    bad = raw.isNotNull() & ~F.coalesce(F.trim(raw).rlike(NUMBER_PATTERN), F.lit(False))
    if gate is not None:
        bad = gate & bad
    return bad


def base_name(path: Column) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def model_from_name(path: Column) -> Column:
    """Characters 21-22 of the base name when both are ASCII digits, else NULL."""
    two = F.substring(base_name(path), 21, 2)
    return F.when(two.rlike(r"^[0-9]{2}$"), two)


def strip_key_prefix(key: Column) -> Column:
    """Access key without a leading NFe or CTe."""
    return F.regexp_replace(key, r"^(NFe|CTe)", "")


def first_44_digits(text: Column) -> Column:
    """First run of exactly 44 consecutive ASCII digits, NULL when none."""
    found = F.regexp_extract(text, r"(?<![0-9])([0-9]{44})(?![0-9])", 1)
    return F.when(found != "", found)


def fingerprint(cause: Column, fix: Column) -> Column:
    """MD5 hex of cause, a vertical bar and fix, NULL taken as the empty string."""
    return F.md5(F.concat(F.coalesce(cause, F.lit("")), F.lit("|"), F.coalesce(fix, F.lit(""))))


def processing_month(day: Column) -> Column:
    """yyyyMM of the previous day: the first of a month belongs to the month before."""
    return F.date_format(F.date_sub(day, 1), "yyyyMM")


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space, line breaks included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def after_marker(text: Column, marker: str) -> Column:
    """Text between the first and second occurrence of ``marker``, or to the end.

    NULL when the marker does not occur.
    """
    pieces = F.split(text, _literal_regex(marker), 3)
    return F.when(F.size(pieces) >= 2, F.element_at(pieces, 2))


def cut_at(text: Column, marker: str) -> Column:
    """Text before the first occurrence of ``marker`` (all of it when absent)."""
    return F.element_at(F.split(text, _literal_regex(marker), 2), 1)


def _literal_regex(marker: str) -> str:
    out = []
    for ch in marker:
        out.append("\\" + ch if not ch.isalnum() and ch != "_" else ch)
    return "".join(out)
