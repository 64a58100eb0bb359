"""Mined phrases equal a direct count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from tracklens.llm.phrases import mine_phrases


def direct(rows, least, most):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in phrases.items():
        inside = lambda q: any(q[i:i + len(words)] == tuple(words) for i in range(1, len(q)))
        if any(len(q) > len(words) + 1 and q[0] == lang and inside(q) and 100 * b >= 80 * a for q, b in phrases.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= most:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


def test_equals_direct_counts(spark, docs):
    chance = random.Random(3)
    words = ["a", "B", "ß", "É", "dd", "ee e", "7", "(x)"]
    rows = [(chance.choice(["en", "de", None, "und"]), "".join(
        chance.choice(words) + chance.choice([" ", " ", " ", "\t ", ", ", "\n", "\r\n", "!"]) for _ in range(chance.randrange(40)))) for _ in range(150)]
    rows += [("en", "new york city hall. New York City hall")] * 20 + [("en", "new york")] * 3
    rows += [(r["lang"], r["text"]) for r in docs.collect()]
    frame = spark.createDataFrame(rows, "lang string, text string")
    for least, most in ((5, 1000), (3, 7)):
        found = mine_phrases(frame, min_count=least, most=most)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == direct(rows, least, most)


def test_no_text(no_docs):
    assert mine_phrases(no_docs).count() == 0
