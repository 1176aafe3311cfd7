"""Lenient numeric and flag casts that never raise, with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.text import WS, strip_whitespace

# A plain decimal number, optionally signed, with an optional exponent (1e2 is 100).
# Spark's own string-to-double cast also accepts suffixes like "1.5d" and hex
# floats, which an export never means as numbers.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_NUMBER = rf"\A{_NUMBER}\z"
PADDED_NUMBER = rf"\A{WS}*+{_NUMBER}{WS}*+\z"


def finite_or_null(c: Column) -> Column:
    """Null for NaN and +/- infinity, the value otherwise."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def lenient_double(text: Column) -> Column:
    """Trimmed text to a finite double, or null.

    Empty text, the tokens inf, infinity, nan, null and none in any case and
    sign, junk, and values that overflow to infinity all become null.
    """
    # Nearly all numbers come without padding, and then one pattern is all that is tried.
    number = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double")).when(
        text.rlike(PADDED_NUMBER), strip_whitespace(text).try_cast("double")
    )
    return finite_or_null(number)


def lenient_flag(text: Column) -> Column:
    """Text flag to boolean: a number is true unless 0, true/false in any case, else null."""
    d = lenient_double(text)
    word = F.lower(strip_whitespace(text))
    return (
        F.when(text == "0", F.lit(False))
        .when(text == "1", F.lit(True))
        .when(d.isNotNull(), d != 0)
        .when(word == "true", F.lit(True))
        .when(word == "false", F.lit(False))
    )


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, including infinities, stays."""
    return F.when(~F.isnan(c), c)


def truncate_to_long(c: Column) -> Column:
    """Truncate a double toward zero to a whole number; null if it does not fit."""
    return c.try_cast("long")
