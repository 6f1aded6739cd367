"""URL verdicts on invented addresses, and top-k search against all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import floor, log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctuality.llm import urls, vectors

RULES = [
    urls.Rule("net", "/", urls.BLOCK),
    urls.Rule("good.net", "/en/", urls.ALLOW),
    urls.Rule("org", "/fr", urls.ALLOW),
]


def test_hosts_paths_and_rules(spark):
    cases = {
        None: ("", "", None),
        "no scheme.net/": ("", "", None),
        "http://Sub.Good.NET/en/x?y#z": ("sub.good.net", "/en/x", "good.net/en/"),
        "http://good.net/EN/": ("good.net", "/EN/", "net/"),
        "https://notnet/": ("notnet", "/", None),
        "https://a.net": ("a.net", "", None),
        "https://a.org/french?u=http://b": ("a.org", "/french", "org/fr"),
        "x://a.com#/p": ("a.com", "", None),
    }
    table = spark.createDataFrame([(k, u) for k, u in enumerate(cases)], "page_id long, url string")
    got = urls.filter_urls(table, RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in got] == list(cases.values())
    verdicts = {r.name: r.verdict for r in RULES}
    assert all(r["verdict"] == verdicts[r["rule"]] for r in got if r["rule"])


def test_model_judges_undecided_urls_by_their_characters(spark):
    """Invented: allowed and blocked paths differ in their syllables, which
    make up most of each URL, and the judged ones have a new host."""
    rng = random.Random(2)
    path = lambda parts: "".join(rng.choices(parts, k=15))
    good, bad = ["news", "item", "read"], ["xxcash", "w1n", "p0ker"]
    rows = [f"http://a.org/fr/{path(good)}" for _ in range(80)] + [f"http://b.net/{path(bad)}" for _ in range(80)]
    new = [(f"http://c.com/{path(p)}", v) for p, v in ((good, "allow"), (bad, "block")) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(rows + [u for u, _ in new])), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.filter_urls(table, RULES).collect()}
    right = sum(got[len(rows) + k] == v for k, (_, v) in enumerate(new))
    assert right >= 38


def test_gram_bits_blend_shorter_contexts(spark):
    rng = random.Random(4)
    grams = {"".join(rng.choices("ab/", k=urls.LENGTH)): (rng.randint(0, 3), rng.randint(0, 3)) for _ in range(60)}

    def likely(gram: str, side: int) -> float:
        if not gram:
            return 1 / urls.ALPHABET
        counts: dict = defaultdict(Counter)
        for g, n in grams.items():
            tail = g[-len(gram) :]
            counts[tail[:-1]][tail[-1]] += n[side]
        seen = counts[gram[:-1]]
        total, kinds = sum(seen.values()), sum(n > 0 for n in seen.values())
        below = likely(gram[1:], side)
        return (seen[gram[-1]] + kinds * below) / (total + kinds) if total else below

    table = spark.createDataFrame([(g, *n) for g, n in grams.items()], "gram string, allow long, block long")
    for gram, bits in urls.gram_bits(table).collect():
        assert bits / urls.UNIT == pytest.approx(log2(likely(gram, 0) / likely(gram, 1)), abs=1e-5)


def best_of_all_pairs(rows: list[tuple], k: int) -> set[tuple]:
    """(query, rank, other, score) for every fiftieth row, in plain integers."""
    ids = np.array([i for i, _ in rows])
    whole = np.array([[floor(256 * x) for x in v] for _, v in rows], object)
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = np.clip(whole @ whole[q], vectors.LEAST, vectors.MOST).astype(np.int64)
        best = [j for j in np.lexsort((ids, ~scores)) if j != q][:k]
        want |= {(int(ids[q]), r, int(ids[j]), int(scores[j])) for r, j in enumerate(best, 1)}
    return want


def test_top_products_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 12))
    rows = [(k, (centres[k % 8] + 0.1 * rng.normal(size=12)).tolist()) for k in range(3000)]
    rows += [(k, rows[0][1]) for k in range(3000, 3300)]  # a common vector
    odd = [(4000, None), (4001, [None] * 12), (4002, [float("nan")] * 12), (4003, [float("inf")] * 12), (4050, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    # Columns with names that the search uses itself.
    table = table.withColumns({c: F.lit(1) for c in ("id", "vector", "dim", "reached", "score", "rank")})
    got = vectors.top_products(table, F.col("vec_id") % 50 == 0, 5).collect()
    want = best_of_all_pairs(rows, 5)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_large_finite_vectors_take_part(spark):
    """Norms from 1 to far beyond what a long can hold as a product."""
    rng = np.random.default_rng(8)
    rows = [(k, (rng.normal(size=4) * 2.0 ** rng.integers(0, 54)).tolist()) for k in range(600)]
    rows += [(700, [1e12, 0.0, 0.0, 0.0]), (701, [0.0, 1e15, 1.0, 0.0]), (702, [1.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vectors.top_products(table, F.col("vec_id") % 50 == 0, 5).collect()
    assert {tuple(r) for r in got} == best_of_all_pairs(rows, 5)
    huge = spark.createDataFrame([(0, [1e308, 0.0]), (1, [0.0, 1e308]), (2, [1e308, 0.0])], table.schema)
    got = vectors.top_products(huge, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, vectors.MOST), (0, 2, 1, 0)]


def test_trees_of_far_clusters_are_not_joined(spark):
    rng = np.random.default_rng(6)
    centres = 900 * rng.normal(size=(20, 16))
    rows = [(k, [int(x) for x in centres[k % 20] + 9 * rng.normal(size=16)]) for k in range(4000)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    sample = vectors.Sample.draw(table, 100)
    candidates = vectors.pack_trees(table, sample, 100).cache()
    queries = vectors.pack_trees(table.where("id % 10 = 0"), sample, 100, 5).cache()
    joined = vectors.tree_pairs(queries, candidates, 3).count()
    assert 0 < joined < queries.count() * candidates.count() / 5


def test_many_trees_take_few_tasks_and_a_small_sample(spark):
    rows = spark.range(20000).select("id", F.array(F.col("id") % 97, F.col("id") % 89).alias("vector"))
    sample = vectors.Sample.draw(rows, 10)
    ordered = rows.orderBy(F.xxhash64("id", "vector")).limit(vectors.SAMPLE).collect()
    assert sample.by_length[2][0].tolist() == [r["id"] for r in ordered]
    trees = vectors.pack_trees(rows, sample, 20)
    cores = spark.sparkContext.defaultParallelism
    assert trees.rdd.getNumPartitions() <= max(4 * cores, 1000 // vectors.TASK_TREES)
    assert trees.count() >= 1000


def test_empty_tables(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vectors.top_products(table, F.col("vec_id") % 50 == 0, 5).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.filter_urls(pages, RULES).count() == 0
