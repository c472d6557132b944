"""Ranked search against a plain scorer."""

import math
import re
from collections import Counter

from netlens.llm import lexical_search

WORDS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return WORDS.findall((text or "").translate(LOWER))


def _ranked(docs, items, k):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            terms = set(_terms(text)) & c.keys()
            gains = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms]
            if sum(gains):
                scores.append((-sum(gains), doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def _search(spark, docs, items, k):
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string"), k
    )
    return {tuple(r) for r in found.collect()}


def test_ranking_equals_a_plain_scorer(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(10_000, None), (10_001, ""), (10_002, " .. "), *[(10_010 + i, docs[3][1]) for i in range(80)]]
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    items += [(900, None), (901, "..."), (902, docs[3][1]), (903, "café Été THE_of 7-up\x7fthe"), (904, "nowhereatall")]
    assert _search(spark, docs, items, 50) == _ranked(docs, items, 50)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 10)
    docs = [(i, f"red word{i % 4} word{i % 7}") for i in range(50)]
    items = [(i, f"word{i} red") for i in range(7)]
    assert _search(spark, docs, items, 5) == _ranked(docs, items, 5)


def test_null_ids_and_empty_tables(spark):
    out = _search(spark, [(None, "same text"), (5, "same text"), (4, "other")], [(None, "same"), (None, "text")], 10)
    assert {(r[0], r[1], r[2]) for r in out} == {(None, 1, 5), (None, 2, None)}
    assert _search(spark, [(1, "a")], [], 3) == set() and _search(spark, [], [(1, "a")], 3) == set()
