"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from shelfscope.functions.text import collapse_whitespace
from shelfscope.operators.words import approx_top_title_words, top_words_from, word_frequency, word_sketches
from shelfscope.plans import catalog_jobs, model_jobs
from shelfscope.plans.inputs import cleaned, listings, loaded_rows


def test_approx_distinct_within_5_percent(spark, odd_dir):
    got = {r[0]: r[1] for r in catalog_jobs.approx_distinct_asins_by_category(spark, odd_dir).collect()}
    raw = listings(spark, odd_dir)
    exact = {
        r[0]: r[1]
        for r in raw.groupBy(collapse_whitespace(F.col("categoryName")).alias("c"))
        .agg(F.count_distinct("asin")).collect()
    }
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_price_quartiles_within_rank_error(spark, odd_dir):
    got = {r[0]: r for r in catalog_jobs.approx_price_quartiles_by_category(spark, odd_dir).collect()}
    prices = {}
    for r in cleaned(spark, odd_dir).products.where("price IS NOT NULL").select("categoryName", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    assert set(got) == set(prices)
    for cat, vals in prices.items():
        s = sorted(vals)
        n = len(s)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[cat][name]
            lo = s.index(v) + 1
            hi = n - s[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_words_bounds(spark, odd_dir):
    rows = loaded_rows(spark, odd_dir)
    exact = {r[0]: r[1] for r in word_frequency(rows).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r[0]: r[1] for r in approx_top_title_words(rows).collect()}
    assert len(got) == 10
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * n
        assert exact[w] >= tenth - 0.002 * n
    for w, c in exact.items():
        if c > tenth + 0.002 * n:
            assert w in got


def test_sketches_of_new_files_merge_with_kept_ones(spark):
    # Made-up titles with a long tail of words, in files that arrive one after the other.
    titles = [(f"f{i % 3}", " ".join(f"w{(i * 7 + j) % (1 + i % 300)}" for j in range(12))) for i in range(4000)]
    rows = spark.createDataFrame(titles, "file_name string, title string").repartition(4)
    exact = Counter(word for _, title in titles for word in title.split())
    kept, new = (word_sketches(rows.where(files), items=96) for files in ("file_name < 'f2'", "file_name = 'f2'"))
    found = {r.word: r.approx_count for r in top_words_from(kept.unionByName(new), items=96).collect()}
    error = 3.5 / 128 * sum(exact.values())
    assert {word for word, count in exact.most_common(10) if count > 2 * error} <= set(found)
    assert found and all(abs(count - exact[word]) <= error for word, count in found.items())



def test_approx_median_impute_rank_error(spark, odd_dir):
    got = {r[0]: r[1] for r in model_jobs.approx_median_impute(spark, odd_dir).collect()}
    ds = model_jobs.labelled(spark, odd_dir).where("split = 'train'")
    for feature, v in got.items():
        vals = sorted(x[0] for x in ds.select(feature).where(f"{feature} IS NOT NULL").collect())
        n = len(vals)
        target = math.ceil(n / 2)
        lo = vals.index(v) + 1
        hi = n - vals[::-1].index(v)
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
