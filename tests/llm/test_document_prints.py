"""Fingerprints follow a plain computation of their signatures, and survive an edit."""

from __future__ import annotations

import hashlib
import re

import pytest

from tracklens.llm.document_prints import COMMON_WORDS, KEPT_HASHES, edited_fingerprints, fingerprints, with_next


def chains(text):
    """Word pairs after anchors, computed directly."""
    words = [None] + [None if len(w) <= 3 or w in COMMON_WORDS else w for w in re.split(r"[\W_]+", text.lower())]
    found = set()
    for i, w in enumerate(words[:-1]):
        if w is None and words[i + 1]:
            found.add((words[i + 1], next((x for x in words[i + 2:i + 5] if x), None)))
    return found or ({text.lower()} if text else set())


def test_sizes_and_equal_texts(docs, no_docs):
    rows = {r["doc_id"]: r for r in fingerprints(docs).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for key, text in texts.items():
        assert rows[key]["size"] == len(chains(text)), text[:40]
        assert len(rows[key]["hashes"]) == min(len(chains(text)), KEPT_HASHES)
    for a in texts:
        for b in texts:
            if texts[a] == texts[b]:
                assert rows[a]["fingerprint"] == rows[b]["fingerprint"]
    assert fingerprints(no_docs).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_next_row(spark, count):
    ids = [i * i for i in range(count)]
    found = with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, v string").repartition(5), "doc_id", ["v"])
    assert sorted((r["doc_id"], r["next_v"]) for r in found.collect()) == [(a, str(b)) for a, b in zip(ids, ids[1:] + ids[:1])]


def test_edited_texts(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ids = sorted(texts)
    rows = {r["doc_id"]: r for r in edited_fingerprints(spark, str(tmp_path)).collect()}
    assert len(rows) == len(ids)
    for key, after in zip(ids, ids[1:] + ids[:1]):
        text, cut = texts[key], len(texts[key]) // 4
        edited = text[:len(text) - cut] + texts[after][:cut]
        row, a, b, c = rows[key], chains(text), chains(edited), chains(texts[after])
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for name, other in (("near_edited", b), ("near_next", c)):
            exact = len(a & other) / len(a | other) if a | other else 1.0
            assert abs(row[name] - exact) < (0.02 if len(a | other) <= KEPT_HASHES else 0.2), (key, name)
