"""Parsing of text fields into typed values; anything unparseable becomes null (or 0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsift.functions.text import trim_ws

# Field values read as missing when a whole raw field equals one of them (the default
# missing-value markers of the pandas CSV reader, which produced the original files' tables).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Accepted time layouts: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, or a bare date (midnight).
_LENIENT_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\\z"
_STRICT_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER = "^[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"
_INTEGER = "^[+-]?[0-9]+\\z"


def parse_time(text: Column) -> Column:
    """Naive timestamp from a trimmed ``yyyy-MM-dd[( |T)HH:mm:ss]`` string; null otherwise.

    The cast rejects impossible calendar values such as February 30 or hour 24.
    """
    s = trim_ws(text)
    return F.when(s.rlike(_LENIENT_TIME), s.try_cast("timestamp_ntz"))


def parse_time_strict(text: Column) -> Column:
    """Naive timestamp only from an exact ``yyyy-MM-dd HH:mm:ss`` string; null otherwise."""
    return F.when(text.rlike(_STRICT_TIME), text.try_cast("timestamp_ntz"))


def parse_count_or_null(text: Column) -> Column:
    """Integer counter from a decimal string, truncated toward zero; null for anything else.

    The exact decimal path keeps large integers exact; the floating path covers exponents
    too large for a decimal.
    """
    exact = text.try_cast("decimal(38,18)").try_cast("bigint")
    approx = text.try_cast("double").try_cast("bigint")
    return F.when(text.rlike(_NUMBER), F.coalesce(exact, approx))


def parse_count(text: Column) -> Column:
    """As :func:`parse_count_or_null`, with 0 instead of null."""
    return F.coalesce(parse_count_or_null(text), F.lit(0).cast("bigint"))


def parse_int(text: Column) -> Column:
    """bigint from an optional sign and decimal digits within range; null otherwise."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def null_if_missing(field: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the whole field equals a missing-value marker (exact, case-sensitive)."""
    return F.when(field.isin(list(tokens)), F.lit(None).cast("string")).otherwise(field)
