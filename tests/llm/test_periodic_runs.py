"""Runs of words against a direct search over all periods, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from shelfscope.llm import periodic_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_definition(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_text(rng: random.Random) -> str:
    """Random words with stretches that repeat, nested and side by side."""
    words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(0, 60))
    for _ in range(rng.randint(0, 4)):
        unit = rng.choices("abcdefgh", k=rng.randint(1, 45)) if rng.random() < 0.7 else words[-rng.randint(1, 40) :]
        words += (unit * rng.randint(2, 9))[: rng.randint(1, 400)]
        words += rng.choices("abcdefghijk", k=rng.randint(0, 9))
    return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    odd = [None, "", " \n", "one", "so " * 5000, "ja nein " * 700, "é ß " * 13, "a b c d e f " * 2]
    thue_morse = " ".join("ab"[bin(i).count("1") % 2] for i in range(700))
    return odd + [thue_morse, f"{thue_morse} {thue_morse}"] + [made_up_text(rng) for _ in range(300)]


def test_runs_match_definition(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    some = 0
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        # Trying every period takes too long for a long text of one word; its run is known.
        expected = [(0, len(words), 1)] if len(words) > 2000 and len(set(words)) == 1 else runs_by_definition(words)
        dropped = np.zeros(len(words), bool)
        for start, length, q in expected:
            dropped[start + q : start + length] = True
        assert [tuple(run) for run in found[i].runs] == expected, i
        assert found[i].n_words == len(words)
        assert found[i].collapsed == " ".join(word for word, drop in zip(words, dropped) if not drop)
        some += len(expected)
    assert some > 300


def test_digests(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in periodic_runs.run_digests(rows).collect():
        words = WORDS.findall(texts[r.doc_id] or "")
        if len(words) > 2000:
            continue
        runs = runs_by_definition(words)
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == longest
        assert r.exponent_milli == (1000 * r.length // r.period if runs else None)


def test_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
