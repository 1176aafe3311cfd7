"""The JVM-side CSV line splitter against a plain state machine of the same rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions.csvline import has_open_quote, raw_fields, split_csv_line


def state_machine(line: str) -> tuple[list[str], bool]:
    fields, i, n, opened = [], 0, len(line), False
    while True:
        while i < n and line[i] in " \t":
            i += 1
        if i < n and line[i] == '"':
            i += 1
            buf, closed = [], False
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    closed = True
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            if closed:
                j = line.find(",", i)
                j = n if j < 0 else j
                buf.append(line[i:j].rstrip(" \t"))
                i = j
            else:
                opened = True
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j].strip(" \t"))
            i = j
        if i < n and line[i] == ",":
            i += 1
            continue
        return fields, opened


# Made-up export lines covering quoting corner cases.
CASES = [
    "",
    ",",
    ",,a,",
    'Z1,"Drill 3"" bit, 0.5"" shank",4.5',
    ' a , "b" ,c ',
    '"abc"def,g',
    '"ab""',
    '"ab"""',
    '"open quote, runs, to end ',
    'x,"broken title "" with, quote',
    'a"b,c"d',
    '"",""""',
    '\t"q"\t,\t',
    '"a\r',
]


def _run(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return df.select("line", split_csv_line(F.col("line")).alias("f"), has_open_quote(raw_fields(F.col("line"))).alias("o")).collect()


def test_corner_cases(spark):
    for r in _run(spark, CASES):
        fields, opened = state_machine(r["line"])
        assert list(r["f"]) == fields, r["line"]
        assert r["o"] == opened, r["line"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"\t é', max_size=30), min_size=20, max_size=20))
def test_random_lines(spark, lines):
    for r in _run(spark, lines):
        fields, opened = state_machine(r["line"])
        assert list(r["f"]) == fields, repr(r["line"])
        assert r["o"] == opened, repr(r["line"])
