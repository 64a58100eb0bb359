"""Ranked search equals a direct computation over every document."""

from __future__ import annotations

import math
import random
import re

from tracklens.llm import ranked_search
from tracklens.llm.ranked_search import best_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def direct(docs, items, k=10):
    said = {d: terms(t) for d, t in docs}
    said = {d: t for d, t in said.items() if t}
    n, total = len(said), sum(map(len, said.values()))
    out = []
    for item, text in items:
        scores = []
        for d, words in said.items():
            m, score = 10 + 90 * len(words) * n // total, 0
            for t in set(terms(text)):
                df = sum(t in w for w in said.values())
                tf = words.count(t)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_equals_direct_scores(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", 4)  # trees with several levels
    monkeypatch.setattr(ranked_search, "TREE_DOCS", 60)
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "x1", "漢字"]
    texts = [" ".join(chance.choices(vocabulary, [1 / (i + 1) for i in range(44)], k=chance.randrange(1, 60))) for _ in range(200)]
    rows = [(i + 100, t) for i, t in enumerate(texts + texts[:30] + ["W1;w2/W3-w4"] * 15)]
    rows += [(r["doc_id"], r["text"]) for r in docs.collect()]
    items = [(1, "w1 w2 w30"), (2, "W39, été? the"), (3, None), (4, ""), (5, "nowhere"), (6, texts[0]), (7, "ÉTÉ 漢字 quick brown"), (None, "w5 w6")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = best_documents(frame, spark.createDataFrame(items, "item_id int, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, found.collect())) == sorted(map(key, direct(rows, [i for i in items if i[0]]) + direct(rows, [items[-1]])))


def test_no_documents_and_no_items(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "the")], "item_id int, text string")
    assert best_documents(no_docs, items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
