"""Split one CSV text line into fields with JVM regular expressions.

The rules are those of a lenient CSV reader that sees one line at a time:

* fields are separated by commas;
* a field whose first non-blank character is a double quote is quoted: ``""``
  inside it is one quote, a lone quote closes it, and any text after the close
  up to the next comma is appended;
* a quote anywhere else is literal;
* a quote that is never closed runs to the end of the line;
* spaces and tabs outside quotes around a field are dropped.

Everything is expressed with ``regexp_extract_all`` and ``transform`` so the
parse stays in the JVM instead of shipping every line to a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its comma (a comma is prepended to the line so that
# every match consumes at least its separator; Java's matcher would otherwise
# skip the comma after an empty first field). Alternatives, in priority order:
# an unclosed quoted field running to the end, a closed quoted field with any
# appended text, and a plain field.
#
# Quoted content is written in the "unrolled" possessive form
# [^"]*+(?:""[^"]*+)*+ : it matches the same text as (?:[^"]|"")* but loops
# once per doubled quote instead of once per character, so long titles neither
# backtrack nor recurse deeply in Java's regex engine.
QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = r',[ \t]*+("' + QUOTED_BODY + r'\z|"' + QUOTED_BODY + r'"[^,]*+|[^,]*+)'
OPEN_QUOTED = r'\A"' + QUOTED_BODY + r'\z'
CLOSED_QUOTED_BODY = r'\A"(' + QUOTED_BODY + r')"'
CLOSED_QUOTED_TAIL = r'(?s)\A"' + QUOTED_BODY + r'"(.*)\z'
BLANKS = " \t"


def raw_fields(line: Column) -> Column:
    """The raw text of each field, quotes still in place (array<string>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def _is_open(f: Column) -> Column:
    return f.rlike(OPEN_QUOTED)


def _rtrim_blanks(c: Column) -> Column:
    return F.rtrim(c, F.lit(BLANKS))


def _unquote(f: Column) -> Column:
    body = F.replace(F.regexp_extract(f, CLOSED_QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = _rtrim_blanks(F.regexp_extract(f, CLOSED_QUOTED_TAIL, 1))
    return (
        F.when(~f.startswith('"'), _rtrim_blanks(f))
        .when(_is_open(f), F.replace(F.substring(f, 2, 1 << 30), F.lit('""'), F.lit('"')))
        .otherwise(F.concat(body, tail))
    )


def split_csv_line(line: Column) -> Column:
    """Field values of one CSV line (array<string>); an empty line gives one empty field."""
    return field_values(raw_fields(line))


def field_values(raw: Column) -> Column:
    """Values of a line's raw fields."""
    return F.transform(raw, _unquote)


def has_open_quote(raw: Column) -> Column:
    """True when one of a line's raw fields is quoted and not closed before the line ends."""
    return F.exists(raw, _is_open)
