"""Ranked search against scores of all documents computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from derivscreen.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "item_id string, doc_id long, text string, score string"


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, best):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    n, total = len(counted), sum(terms.total() for _, terms in counted)
    holding = Counter(term for _, terms in counted for term in terms)
    ranking = set()
    for item_id, text in set(items):
        scored = []
        for doc_id, held in counted:
            damping = 100 - 25 + (25 * held.total() * n) // total
            score = 0
            for term in terms_of(text):
                if held[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                    score += weight * ((1_000_000_000 * held[term]) // (1000 * held[term] + 12 * damping))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda row: (row[0], row[1], row[2] or 0))
        ranking |= {(item_id, k + 1, row[2], -row[0]) for k, row in enumerate(scored[:best])}
    return ranking


@pytest.mark.parametrize("block_postings", [100, lexical_search.BLOCK_POSTINGS])
def test_ranking_equals_scores_of_all_documents(spark, block_postings):
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(5000)] + ["Été", "日本", "don't", "A-1", "\x7f", "İx"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(60)]  # ties
    docs += [(None, docs[3][1]), (7, docs[3][1]), (2000, None), (2001, ""), (2002, " -- "), (2003, "w1 " * 50_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 30)))) for i in range(15)]
    items += [(20, docs[3][1]), (20, docs[3][1]), (21, None), (22, ""), (23, "nowhere"), (None, "w1 w2 w3")]
    items += [(24, " ".join(f"w{k}" for k in range(150)))]
    table = spark.createDataFrame([("x", *row, "y") for row in docs], DOCS).repartition(3)
    item_table = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.best_documents(table, item_table, block_postings=block_postings).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == plain_ranking(docs, items, 20)


def test_query_set_in_several_blocks_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 3} common") for i in range(90)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i} b{i % 4}") for i in range(9)], "item_id long, text string")
    whole = {tuple(row) for row in lexical_search.best_documents(docs, items).collect()}
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK_BYTES", 30)
    assert {tuple(row) for row in lexical_search.best_documents(docs, items).collect()} == whole


def test_empty_tables_give_no_ranking(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical_search.best_documents(docs.limit(0), items).collect() == []
    assert lexical_search.best_documents(docs, items.limit(0)).collect() == []
