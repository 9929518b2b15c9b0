"""Ranked search against a plain scorer."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from featureflow.llm import search
from tests.llm.rows import documents, odd_texts, words

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def term_list(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, items, k):
    counts = [Counter(term_list(t)) for t in texts]
    total, n = sum(c.total() for c in counts), sum(1 for c in counts if c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in enumerate(counts):
            score = 0
            for term in set(term_list(text)):
                df = sum(term in other for other in counts)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                if c[term]:
                    m = 50 + 50 * c.total() * n // total
                    score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("documents_together, terms_together", [(512, 4096), (3, 5)])
def test_best_documents_of_each_item(spark, monkeypatch, documents_together, terms_together):
    monkeypatch.setattr(search, "TERMS_TOGETHER", terms_together)
    texts = [*odd_texts(), "É é X_x x-X 9", *[words(7, 30)] * 9, *(words(i, 40) for i in range(20))]
    items = [(0, words(7, 12)), (1, "é X two"), (2, None), (3, "..."), (4, words(2, 50)), (5, "unheardof"), (6, "an a No to no")]
    table = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    for k in (4, 50):
        got = search.search(documents(spark, texts).repartition(3), table, k, documents_together)
        assert sorted(map(tuple, got.collect())) == ranked(texts, items, k)


def test_items_in_blocks_repeated_rows_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_TOGETHER", 1)
    docs = spark.createDataFrame([(3, "one two"), (3, "one two"), (None, "one two"), (4, "three"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two"), (1, "two"), (None, "three")], "item_id long, text string")
    got = sorted(((r.item_id, r["rank"], r.doc_id) for r in search.search(docs, items).collect()), key=str)
    assert got == sorted([(1, 1, None), (1, 2, 3), (1, 3, 3)] * 2 + [(None, 1, 4)], key=str)


def test_nothing_to_find(spark):
    docs, items = documents(spark, ["one", None]), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.search(docs.where("false"), items).count() == 0
    assert search.search(docs.where("text is null"), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0


def test_long_texts_are_read_whole(monkeypatch):
    monkeypatch.setattr(search, "_BLOCK", 50)
    text = words(3, 500) + "x" * 200 + " End"
    assert [t.decode() for block in search.terms(text) for t in block] == term_list(text)


def test_sums_over_a_vocabulary_tile_stay_exact():
    weights = np.full(10, search._WEIGHTS // 3)
    tiles = search.vocabulary_tiles(weights)
    assert [i for a, b in tiles for i in range(a, b)] == list(range(10))
    assert all(int(weights[a:b].sum()) * 1_000_000 < 2**53 for a, b in tiles)
