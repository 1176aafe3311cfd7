"""Whitespace handling and title tokenisation as JVM-side regular expressions.

Python's notion of whitespace (``str.split``, ``str.strip``, ``\\s`` in ``re``)
covers 29 characters; Java's ``\\s`` covers six and Spark's ``trim`` only the
space. ``WS`` is a Java regex class with exactly Python's set, so cleaning
matches what users of pandas-style tools expect, while staying inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set: \t \n \v \f \r, the four information separators
# \x1c-\x1f, NEL \x85, and every Unicode space, line and paragraph separator (\p{Z}).
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NOT_WS = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"


def collapse_whitespace(c: Column) -> Column:
    """Turn each run of whitespace into one space, then strip both ends."""
    return strip_whitespace(F.regexp_replace(c, WS + "+", " "))


def strip_whitespace(c: Column) -> Column:
    """Remove whitespace at both ends only; inner spacing stays."""
    return F.regexp_replace(c, r"\A" + WS + "+|" + WS + r"+\z", "")


def is_blank(c: Column) -> Column:
    """True for an empty or whitespace-only string, null for null."""
    return F.regexp_replace(c, WS + "+", "") == ""


def lower_words(c: Column) -> Column:
    """Lower-case a text and split it on whitespace runs; never yields empty words.

    ``split`` would keep empty strings at the edges, so words are extracted
    with a non-whitespace pattern instead. A null text gives null.
    """
    return F.regexp_extract_all(F.lower(c), F.lit(NOT_WS + "+"), 0)
