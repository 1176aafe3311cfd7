"""Every stage of the corpus pipeline on small made-up rows, and documents picked by id."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from shelfscope.llm.touched_rows import mark_touched, without

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng: random.Random, letters: str, words: int = 60) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents in two made-up languages: 0 is copied by 1, 2 shares a line with 3, 4 holds a benchmark item, 5 to 7 have no text."""
    rng = random.Random(4)
    texts = [made_up_text(rng, "abcde" if i % 2 else "vwxyz") for i in range(60)]
    texts[1] = texts[0]
    line = made_up_text(rng, "vwxyz", 12)
    texts[2] += "\n" + line
    texts[3] += "\n" + line
    item = made_up_text(rng, "vwxyz", 30)
    texts[4] += " " + item
    rows = [(i, text, "ab" if i % 2 else "vw", None, len(text)) for i, text in enumerate(texts)]
    rows[5:8] = [(5, None, "ab", None, None), (6, "", None, "x", 0), (7, " 12 - 34 \n", "ab", "x", 10)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.dtypes == docs.dtypes
        kept[name] = {r.doc_id: r for r in out.collect()}
    languages, lines, copies, leaks = kept.values()
    assert set(languages) == set(everything) - {5, 6, 7}
    # A document that repeats another one has no line left; a shared line stays with the first.
    assert 1 not in lines and {0, 2, 3, 4} <= set(lines)
    assert lines[2].text == everything[2].text and lines[3].text == everything[3].text.split("\n")[0]
    assert lines[3].n_chars == len(lines[3].text)
    assert {0, 2, 3, 4} <= set(copies) and 1 not in copies
    assert set(leaks) == set(everything) - {4}


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_run(spark, folder):
    out = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in out} == set(range(60)) - {1, 4, 5, 6, 7}
    assert all(r.n_pieces == len(r.pieces) > 0 for r in out)


def test_documents_without_some_ids(spark):
    docs = spark.createDataFrame([(None, "x"), *((i, "x") for i in range(-50, 3000)), (7, "again")], "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in (*range(0, 3000, 7), 9999)], "doc_id long")
    marked = {r.doc_id: r._touched for r in mark_touched(docs, ids).collect()}
    assert all(marked[i] for i in range(0, 3000, 7)) and sum(marked.values()) < 450
    left = [r.doc_id for r in without(docs, ids).collect()]
    assert sorted(left, key=str) == sorted([None, *(i for i in range(-50, 3000) if i < 0 or i % 7)], key=str)
