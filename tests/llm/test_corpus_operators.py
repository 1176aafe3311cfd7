"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import (
    byte_repeats,
    chat_format,
    contamination,
    fingerprints,
    html_text,
    language_id,
    near_duplicates,
    passages,
    sentence_pieces,
    similar_lines,
)

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def words(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").encode())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages, repeated words, nulls and empty texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdéß", k=rng.randint(2, 7))) for _ in range(400)]
    shared = " ".join(rng.choices(vocabulary, k=120))
    texts: list[str | None] = [None, "", " \n\t ", "one", "One two", "x" * 900, "so " * 300]
    for i in range(60):
        own = rng.choices(vocabulary, k=rng.randint(3, 200))
        texts.append("\n".join(" ".join(own[j : j + 12]) for j in range(0, len(own), 12)))
        if i % 3 == 0:
            texts.append(texts[-1])
        if i % 4 == 0:
            own[rng.randrange(len(own))] = "changed"
            texts.append("\n".join(" ".join(own[j : j + 12]) for j in range(0, len(own), 12)))
        if i % 5 == 0:
            texts.append(f"{texts[-1]} {shared} {i}")
    rng.shuffle(texts)
    return [(i * 3, text, None if i % 7 == 0 else "en", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_passages_match_brute_force(docs, rows):
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), doc_id)
    expected = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc_id for j in range(i, i + 13)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        expected[doc_id] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert sum(x[1] for x in expected.values()) > 1000
    assert {r[0]: tuple(r)[1:] for r in passages.passage_digests(docs).collect()} == expected


def test_passages_with_half_equal_hashes_stay(spark):
    # Made-up passages: they start with the same five words, and their window hashes agree in the upper 32 bits.
    texts = ["685 941 862 691 207 657 155 925 113 104 367 344 929", "685 941 862 691 207 558 819 782 900 5 742 153 239"]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[1]])), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in passages.passage_digests(docs).collect()} == {0: 0, 1: 0, 2: 13}


def test_only_texts_with_repeated_passages_are_shuffled(spark):
    text = "array_join(transform(sequence(1, 20), i -> concat(id, 'w', i)), ' ') AS text"
    docs = spark.range(0, 40, 1, 4).selectExpr("id AS doc_id", text)
    docs = docs.unionByName(docs.where("doc_id = 7").withColumn("doc_id", F.lit(50).cast("long")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = passages.passage_digests(docs).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.doc_id: r.n_removed for r in found} == {i: 0 for i in range(40)} | {50: 20}
    # The others still lie beside those that they were read with.
    together = {(r.doc_id // 10, r.part) for r in found if r.doc_id != 50}
    assert len(together) == len({part for _, part in together}) == 4


def byte_repeats_by_brute_force(rows: list[tuple]) -> dict[int, tuple]:
    counts: dict[bytes, int] = {}
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    for text in texts.values():
        for i in range(len(text) - 399):
            counts[text[i : i + 400]] = counts.get(text[i : i + 400], 0) + 1
    expected = {}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        spans = int(np.sum(gone[:-1] & ~np.append(False, gone[:-2]))) if text else 0
        kept = bytes(x for x, y in zip(text, gone) if not y)
        expected[doc_id] = (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return expected


@pytest.mark.parametrize("group_contexts", [1000, 1])
def test_byte_repeats_match_brute_force(docs, rows, monkeypatch, group_contexts):
    monkeypatch.setattr(byte_repeats, "GROUP_CONTEXTS", group_contexts)
    expected = byte_repeats_by_brute_force(rows)
    assert sum(x[1] for x in expected.values()) > 2000
    assert {r[0]: tuple(r)[1:] for r in byte_repeats.repeat_digests(docs).collect()} == expected


def test_byte_repeats_of_a_common_passage_are_compared_in_small_groups(spark, monkeypatch):
    # Made-up texts around one passage. Some share a few more bytes of it, so that whole windows repeat.
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefgh ", k=460))
    rows = []
    for i in range(1300):
        before, after = ("".join(rng.choices("abcdefgh ", k=200)) for _ in range(2))
        rows.append((i, before + passage[: 460 if i % 9 == 0 else rng.randint(300, 420)] + after))
    compare = byte_repeats.compare_rows

    def compare_small(batches):
        sizes: dict[int, int] = {}
        for batch in (batches := list(batches)):
            for anchor in batch.column("anchor").to_pylist():
                sizes[anchor] = sizes.get(anchor, 0) + 1
        assert max(sizes.values(), default=0) <= 1000
        yield from compare(iter(batches))

    monkeypatch.setattr(byte_repeats, "compare_rows", compare_small)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = byte_repeats_by_brute_force(rows)
    assert {r[0]: tuple(r)[1:] for r in byte_repeats.repeat_digests(docs).collect()} == expected


def test_suffix_order_is_sorted():
    rng = random.Random(1)
    for _ in range(40):
        text = bytes(rng.choices(b"ab\x00", k=rng.randint(1, 200)))
        order = byte_repeats.suffix_order(np.frombuffer(text, np.uint8), 400)
        assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_match_brute_force(docs, rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = [x.lower() for x in words(text)]
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    expected = {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert any(not x[2] for x in expected.values())
    found = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_similar_lines_match_brute_force(docs, rows):
    lines = [
        ((doc_id, i), frozenset(x.lower() for x in words(line)))
        for doc_id, text, *_ in rows
        for i, line in enumerate((text or "").split("\n"))
    ]
    expected = {
        place
        for k, (place, own) in enumerate(lines)
        if own and any(len(own & other) * 100 >= len(own | other) * 80 for _, other in lines[:k])
    }
    found = similar_lines.repeated_lines(docs).collect()
    assert expected and {tuple(r) for r in found} == expected


def test_lines_keep_several_candidates(spark):
    texts = [(i, 0, " ".join([f"word{k}" for k in range(19)] + [f"other{i}"])) for i in range(3)]
    df = spark.createDataFrame(texts, "doc_id long, line long, text string")
    order = similar_lines.word_order(df)
    met = similar_lines.prefix_words(df, order, 80, firsts=np.zeros(similar_lines.TABLE_BITS // 8, np.uint8))
    found = similar_lines.best_candidates(similar_lines.candidate_pairs(met, 80)).collect()
    assert {r.doc_a: ({x.doc_b for x in r.found}, r.more) for r in found} == {1: ({0}, False), 2: ({0, 1}, False)}


def test_chats_read_back_exactly(spark):
    # Made-up turns that hold control strings, also escaped ones.
    turns = [
        (1, 0, "user", "a<|turn|>x <\\|end|> <\\\\s> <"), (1, 1, "user", None), (1, 2, "assistant", "é\n<"),
        (1, 3, "assistant", "|next|>\n"), (1, None, None, "z\\"), (2, 0, "a\n b", ""), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for row in chat_format.chat_digests(df).collect():
        own = [x for x in turns if x[0] == row.conv_id]
        text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text for _, _, role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(text.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_pieces_decode_to_the_text(docs, rows):
    first = {r.doc_id: r for r in sentence_pieces.segment_documents(docs).collect()}
    again = {r.doc_id: r for r in sentence_pieces.segment_documents(docs.repartition(7)).collect()}
    assert first == again and len(first) == len(rows) and all(r.lossless for r in first.values())


def test_pieces_are_sampled_by_weight():
    import pyarrow as pa

    vocabulary = sentence_pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids, offsets = sentence_pieces.sample_pieces(pa.array(["the"] * 20000), np.arange(20000), vocabulary)
    drawn: dict[tuple, int] = {}
    for a, b in zip(offsets, offsets[1:]):
        drawn[tuple(ids[a:b])] = drawn.get(tuple(ids[a:b]), 0) + 1
    rank = dict(zip(vocabulary.ids, vocabulary.weights))
    total = {x: np.exp(sum(rank[i] for i in x)) for x in drawn}
    for x, n in drawn.items():
        assert abs(n / 20000 - total[x] / sum(total.values())) < 0.02


def test_languages_are_told_apart(spark):
    # Made-up languages: words over different letters.
    rng = random.Random(2)
    rows = []
    for i in range(300):
        lang, letters = [("aa", "abcde"), ("bb", "efgha"), ("cc", "éßüab")][i % 3]
        rows.append((i, " ".join("".join(rng.choices(letters, k=4)) for _ in range(25)), lang))
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 %!", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict_languages(docs).collect()}
    held = [i for i in range(300) if found[i].held_out]
    assert len(held) > 60 and sum(found[i].lang_pred == rows[i][2] for i in held) > 0.97 * len(held)
    assert found[900].lang_pred == found[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())


def test_fingerprints_count_differences():
    import pyarrow as pa

    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdefgh", k=3)) + str(i) for i in range(400)]
    left, right = "\n".join(lines), "\n".join(lines[:300] + lines[350:])
    a, b = (fingerprints.paragraph_digests(pa.array([x, None, "x"])) for x in (left, right))
    sets = [set(x[0][x[1][0] : x[1][1]].tolist()) for x in (a, b)]
    expected = 1 - len(sets[0] ^ sets[1]) / (len(sets[0]) + len(sets[1]))
    assert np.allclose(fingerprints.likeness(a, b), [expected, 1, 1]) and 0.8 < expected < 1
    assert fingerprints.sketch(*a).texts()[2] == fingerprints.sketch(*b).texts()[2]


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=30))) for i in range(20)] + [(98, None), (99, "too short")]
    docs = [(i, " ".join(rng.choices(vocabulary, k=100))) for i in range(40)] + [(500, None), (501, "")]
    for i, text in items[:20]:
        w = text.split()
        w[3], w[17] = "edited", w[17].upper()
        del w[9]
        docs.append((100 + i, f"{docs[i][1]}\n{' '.join(w)} {docs[i][1]}"))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_items(docs, items).collect()} == {(100 + i, i) for i in range(20)}
    assert contamination.drop_contaminated(docs, items).count() == 42


def test_pages_are_laid_out():
    # Made-up markup with left-out end tags, hidden parts and a table.
    page = (
        "<head><title>no</title></head><ul><li>a<li>b &amp; c<ol><li>x<li>y</ol></ul><p>one<p>two<br>three"
        "<table><tr><td>a<td>bb<tr><td>ccc<td>d</table><div hidden>no</div><pre> k\n  l</pre>tail <i>z</i><script>no</script>"
    )
    assert html_text.visible_text(page) == (
        "- a\n- b & c\n  1. x\n  2. y\n\none\n\ntwo\nthree\n\na    bb\nccc  d\n\n k\n  l\n\ntail z"
    )
    assert html_text.visible_text("<div>" * 3000 + "deep<p>x") == "deep\n\nx" and html_text.visible_text("") == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><title>T</title><p>Hello", "Hello"),
        ("<html><head>\n<meta charset=utf-8><title>T</title>\n<style>a</style> Hello <b>you</b>", "Hello you"),
        ("<head><noscript><img src=x></noscript><title>T</title></head><body>Hello", "Hello"),
        ("<head><main>Hello</main><title>T</title></head><body>you", "Hello\nyou"),
    ],
)
def test_heads_end_where_content_begins(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize(
    ("attributes", "hidden"),
    [
        (' title="a hidden gem here"', False), (' class="nav hidden md:flex"', False), (" data-x='style=display:none'", False),
        (' data-style="display:none"', False), (' style="display:none; display: block"', False), (" hidden", True), (' a="b"HIDDEN=""', True),
        (" style='color:red; Display : none'", True), (" style=visibility:hidden", True), (' style="display:none!important;display:block"', True),
    ],
)
def test_only_hiding_attributes_hide(attributes, hidden):
    assert html_text.visible_text(f"<a{attributes}>text</a>") == ("" if hidden else "text")


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (
        passages.passage_digests(empty), byte_repeats.repeat_digests(empty), near_duplicates.near_duplicate_groups(empty),
        similar_lines.remove_repeated_lines(empty), sentence_pieces.segment_documents(empty), language_id.predict_languages(empty),
        contamination.find_items(empty, spark.createDataFrame([], "item_id long, text string")),
    ):
        assert result.count() == 0
