"""Address rules and vector search against plain Python."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import url_filter, vector_search


def test_rules_and_listed_addresses(spark):
    urls = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "https://www.Example.NET/en/1?q=1#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notnet/": ("notnet", "/", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://b.com/p/?utm_source=x&b=2&a=1": ("b.com", "/p/", None, "block"),
        "https://www.b.com/p?a=1&b=2#top": ("www.b.com", "/p", None, "block"),
        "http://b.com/p": ("b.com", "/p", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "kept") for u in urls] * 2, "url string, listed string")
    unwanted = spark.createDataFrame([("ftp://b.com/p?b=2&a=1",), (None,), ("http://c.org/",)] * 2, "url string")
    rows = url_filter.judge_urls(pages, unwanted).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]], r["url"]
        assert r["listed"] == "kept"
    assert url_filter.judge_urls(pages, unwanted.limit(0)).where("verdict = 'block'").count() == 2


def test_bloom_filter_misses_nothing(spark):
    listed = spark.range(5000).select(F.concat(F.lit("u"), "id").alias("u"))
    table = url_filter.bloom_filter(listed, "u")
    assert listed.where(url_filter.may_be_listed(F.col("u"), table)).count() == 5000
    others = spark.range(5000).select(F.concat(F.lit("v"), "id").alias("u"))
    assert others.where(url_filter.may_be_listed(F.col("u"), table)).count() < 250


def test_search_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(12)]) for i in range(700)]
    rows += [(700 + i, rows[i][1]) for i in range(50)]  # ties
    rows += [(900, None), (901, [math.nan] * 12), (902, [None] * 12), (903, []), (904, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>").repartition(5)
    whole = df.select("id", vector_search.whole_vector(F.col("v"), 64).alias("v"))
    got = {}
    for r in vector_search.top_products(whole, F.col("id") % 100 == 0, 7).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    ids = np.array([i for i, v in rows[:750]])
    data = np.floor(64 * np.array([v for i, v in rows[:750]])).astype(int)
    assert set(got) == set(range(0, 750, 100))
    for q in got:
        scores = data @ data[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        assert got[q] == {k + 1: (ids[i], scores[i]) for k, i in enumerate(best)}


def test_search_over_few_vectors(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2]), (2, [3])], "id long, v array<long>")
    rows = vector_search.top_products(df, F.col("id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in rows] == [(2, 3), (1, 2)]
    assert vector_search.top_products(df.limit(0), F.col("id") == 0).count() == 0
