"""Ranked search against scoring every document for every query in plain Python."""

import math
import re
from collections import Counter

import numpy as np

from eventide.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def expected(docs, queries, k):
    counted = [(i, terms(text)) for i, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, own in counted:
            m = 75 + (25 * sum(own.values()) * n) // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * ((10 ** 9 * own[w]) // (1000 * own[w] + 12 * m))
                        for w, times in terms(text).items() if w in own)
            scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, s[2], -s[0]) for rank, s in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return Counter(out)


def test_equals_scoring_every_document(spark):
    """Frequent and rare words, ties between repeated texts, nulls, empty and long texts, clashing columns."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "x_y", "NÚM3"]
    odds = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=odds / odds.sum()))
    docs = [(i, text(int(rng.integers(1, 40)))) for i in range(300)] + [(1000 + i, "w50 w3, W50; copies") for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "--- !"), (2003, text(30_000)), (None, "w50 w50 w50"), (5, docs[5][1])]
    queries = [(i, text(12)) for i in range(15)] + [(20, "w50"), (21, None), (22, "nowhere"), (None, "w3 w3 w40"), (20, "w50")]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, shard string").repartition(5)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, query int")
    got = Counter(tuple(r) for r in search.search(rows, asked, k=7).collect())
    assert got == expected(docs, queries, 7)


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search.search(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search.search(some, queries).count() == 0


def test_accumulators_stop_without_losing_a_document():
    rng = np.random.default_rng(5)
    for _ in range(50):
        postings = []
        for share in sorted(rng.random(6)):
            holders = np.flatnonzero(rng.random(400) < share)
            postings.append((holders, rng.integers(0, int(100 / (share + 0.01)) + 1, len(holders))))
        full = np.zeros(400, np.int64)
        for holders, gains in postings:
            full[holders] += gains
        best, scores = search.best_accumulators(postings, 400, 10)
        least = np.sort(full)[-10]
        want = np.flatnonzero((full >= least) & (full > 0))
        assert best.tolist() == want.tolist() and scores.tolist() == full[want].tolist()


def test_long_texts_are_cut_between_terms():
    text = "ab cd-" * 500_000
    assert sum(len(x) for x in search.terms_of(text)) == 1_000_000
