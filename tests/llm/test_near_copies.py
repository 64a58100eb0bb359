"""Near-duplicate joins and passage removal against brute force."""

from __future__ import annotations

import glob
import random
import tempfile
import time

import numpy as np
import pytest
from tracklens.llm.corpus import bit_table, may_hold
from tracklens.llm.near_vectors import candidate_pairs, near_vector_groups, passed_filters


def _components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _text_groups(texts, width=3, percent=90):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {b" ".join(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = _components(sets, linked)
    return {i: (len(s), label[i]) for i, s in sets.items()}


def _as_texts(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


def test_vector_groups(spark):
    random_ = np.random.default_rng(5)
    base = random_.standard_normal((60, 24))
    near = base[:30] + 0.05 * random_.standard_normal((30, 24))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (2 * base[1]).tolist(), [0.0] * 24, None, [],
               [float("nan")] * 24, [None, 1.0], [1.0, 0.0], [1.0, 0.1]]
    ids = range(len(vectors))
    usable = {i: np.array(v, float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a in usable for b in usable if a < b and len(usable[a]) == len(usable[b])
              and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.95]
    label = _components(ids, linked)
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vector_groups(df).collect()}
    assert got == {i: (sum(i in pair for pair in linked), label[i], label[i] == i) for i in ids}
    assert near_vector_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("width", [8, 32, 64])
def test_close_vectors_share_a_filter_in_the_largest_code(width):
    chance = np.random.default_rng(width)
    x, away = chance.standard_normal((2, 300, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95 ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    a, b = (set(zip(*map(np.ndarray.tolist, passed_filters(v, 20_000)))) for v in (x, y))
    assert len({row for row, _ in a & b}) >= 297


def test_vectors_far_apart_are_dropped_before_they_are_compared(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((2000, 24))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = rng.standard_normal((200, 24))
    side -= (side * base[:200]).sum(axis=1, keepdims=True) * base[:200]
    near = 0.96 * base[:200] + 0.28 * side / np.linalg.norm(side, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(np.concatenate([base, near]).tolist())), "id long, unit array<double>")
    pairs = {tuple(r) for r in candidate_pairs(df, 90).collect()}
    assert len({(i, 2000 + i) for i in range(200)} & pairs) >= 198
    assert len(pairs) < 20_000


def test_a_bit_table_leaves_no_shuffled_rows(spark):
    """What is shuffled to make a table is deleted when it is made, not when memory runs short."""
    def shuffled():
        return set(glob.glob(f"{tempfile.gettempdir()}/blockmgr-*/*/shuffle_*.data"))

    before = shuffled()
    assert may_hold(bit_table(spark.range(1000), "id"), np.arange(1000)).all()
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
