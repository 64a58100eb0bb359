"""Identify the language of texts by combining all evidence about them.

Four kinds of evidence meet in one Bayesian posterior: the text itself (byte trigrams), the
language its markup declares, the suffix of its address, and what else its host publishes.
All of them are learnt from the rows at hand. Trigram likelihoods come from the declared
languages, which may be wrong at times. Host priors are shares of the languages found in
all texts of a host, smoothed towards those of its domain, of the address suffix and of
all rows in turn. Texts in other languages and noise have a class of their own: it
expects bytes in any order, and what the rows hold that declare another language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.corpus import slices
from tracklens.sources.tables import read_table

LANGUAGES = ("de", "en", "es", "fr")
SLOTS = 1 << 14
SLICE = 1 << 20
# Rows that a wider group counts for when it smooths a narrower one.
STRENGTH = 5.0
# Overlapping trigrams repeat evidence, so each counts for a third.
TRIGRAM_WEIGHT = 1 / 3
MIN_PROBABILITY = 0.5
# Trigrams of any order that each language is taken to hold besides those seen.
UNSEEN = SLOTS / 2
# Which number a text holds says nothing about its language.
ANY_DIGIT = bytes.maketrans(b"123456789", b"0" * 9)


def _slots(codes: np.ndarray) -> np.ndarray:
    return codes * np.uint32(2654435761) >> np.uint32(18)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all trigrams of the texts in a row, and where each text's begin (two markers end a text)."""
    encoded = [(t or "").encode().lower().translate(ANY_DIGIT) + b"\n\n" for t in texts]
    raw = np.frombuffer(b"".join(encoded) + b"\n\n", np.uint8).astype(np.uint32)
    codes = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
    return _slots(codes), np.cumsum([0, *map(len, encoded)])


def _declared(column: str | None, languages: Sequence[str]) -> Column:
    """The declared language's place in the list; one beyond it for another, two beyond it for none."""
    if column is None:
        return F.lit(len(languages) + 1)
    short = F.lower(F.regexp_extract(F.col(column).cast("string"), "^([A-Za-z]{2,3})(?:$|[-_])", 1))
    place = F.when(F.coalesce(short, F.lit("")) == "", len(languages) + 1)
    for i, language in enumerate(languages):
        place = place.when(short == language, i)
    return place.otherwise(len(languages))


def _any_order(n: np.ndarray) -> np.ndarray:
    """Probability of each trigram slot if bytes follow each other by chance; half of the mass is spread evenly."""
    share = n / max(n.sum(), 1)
    pairs, codes = np.outer(share, share).ravel(), np.arange(1 << 16, dtype=np.uint32)
    out = np.full(SLOTS, 1 / SLOTS)
    if n.any():
        chance = sum(share[b] * np.bincount(_slots(codes | np.uint32(b << 16)), pairs, SLOTS) for b in np.flatnonzero(n).tolist())
        out = (out + chance) / 2
    return out


def _trigram_table(rows: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Log likelihood of each trigram slot in each language and, last, in other texts, from the rows that declare one."""
    classes = len(languages) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((classes + 1, SLOTS), np.int64)  # the last row counts single bytes
        for part in slices(batches, text=0, most=SLICE):
            texts = part.column(0).to_pylist()
            slots, starts = _trigrams(texts)
            owner = np.repeat(part.column(1).to_numpy(), np.diff(starts))
            said = "".join(t or "" for t in texts).encode().lower().translate(ANY_DIGIT)
            counts[classes, :256] += np.bincount(np.frombuffer(said, np.uint8), minlength=256)
            for i in range(classes):
                counts[i] += np.bincount(slots[owner == i], minlength=SLOTS)
        language, slot = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(language, pa.int32()), pa.array(slot, pa.int32()),
                                          pa.array(counts[language, slot])], names=["language", "slot", "n"])

    found = (rows.where(F.col("declared") < classes).select("text", "declared")
             .mapInArrow(run, "language int, slot int, n long").groupBy("language", "slot").agg(F.sum("n").alias("n"))
             .toPandas())
    counts = np.zeros((classes + 1, SLOTS))
    counts[found["language"], found["slot"]] = found["n"]
    chance = np.full((classes, 1), UNSEEN)
    chance[-1] = max(UNSEEN, counts[-2].sum())
    counts = counts[:-1] + chance * _any_order(counts[-1, :256])
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _sums(names: Sequence[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def identify_language(rows: DataFrame, id_col: str, text_col: str, declared_col: str | None = None,
                      host_col: str | None = None, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """``(id_col, language, probability, text_language)`` for every row.

    ``language`` is the most probable of ``languages``. It is null where its posterior is
    below a half, where another language or noise is more probable, and where the text is
    null or blank, however much its host suggests. ``probability`` is that of the most
    probable class. ``text_language`` goes by the text alone. Ties go to the language listed first.
    ``declared_col`` may hold any text; region parts such as in ``en-GB`` are left out.
    ``host_col`` is a host name; its last part is the address suffix. Repeated rows stay.
    """
    names = [f"p{i}" for i in range(len(languages) + 1)]
    kind = rows.schema[id_col].dataType.simpleString()
    host = F.lower(F.col(host_col).cast("string")) if host_col else F.lit(None).cast("string")
    base = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       _declared(declared_col, languages).alias("declared"), host.alias("host"))
    table = _trigram_table(base, languages)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=SLICE):
            texts = part.column(1).to_pylist()
            slots, starts = _trigrams(texts)
            scores = np.stack([np.add.reduceat(t[slots].astype(np.float64), starts[:-1]) for t in table])
            scores = np.exp((scores - scores.max(axis=0)) * TRIGRAM_WEIGHT)
            shares = scores / scores.sum(axis=0)
            said = pa.array([bool(t and t.strip()) for t in texts])
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), said, *map(pa.array, shares)],
                                             names=["id", "declared", "host", "said", *names])

    scored = base.mapInArrow(
        run, f"id {kind}, declared int, host string, said boolean, " + ", ".join(f"{n} double" for n in names)).checkpoint()
    spoken = scored.where("said")

    # What markup declares where a language is spoken: a table of a few numbers.
    seen = np.ones((len(languages) + 2, len(names)))
    for row in spoken.groupBy("declared").agg(*_sums(names)).collect():
        seen[row["declared"]] += row[1:]
    trust = np.log(seen / seen.sum(axis=0))
    everywhere = seen.sum(axis=0) / seen.sum()

    domain, suffix = F.substring_index("host", ".", -2), F.substring_index("host", ".", -1)
    hosts = (spoken.where(F.col("host").isNotNull()).groupBy("host").agg(*_sums(names))
             .withColumns({"domain": domain, "suffix": suffix}).checkpoint())
    wider: list[Column] = [F.lit(float(p)) for p in everywhere]
    for level in ("suffix", "domain", "host"):
        if level != "host":
            sums = hosts.groupBy(level).agg(*[F.sum(n).alias(f"{level}_{n}") for n in names])
            hosts = hosts.join(sums, on=level)
        own = [F.col(f"{level}_{n}" if level != "host" else n) for n in names]
        total = sum(own[1:], own[0]) + STRENGTH
        wider = [(n + STRENGTH * w) / total for n, w in zip(own, wider)]
    priors = hosts.select("host", *[F.log(w).alias(f"h{i}") for i, w in enumerate(wider)]).checkpoint()

    joined = scored.join(priors, on="host", how="left")
    evidence = [F.log(F.greatest(F.col(n), F.lit(1e-300))) + F.coalesce(F.col(f"h{i}"), F.lit(float(np.log(everywhere[i]))))
                + F.element_at(F.array(*map(F.lit, trust[:, i].tolist())), F.col("declared") + 1)
                for i, n in enumerate(names)]
    best = joined.select("id", "said", F.array(*names).alias("text"), F.array(*evidence).alias("evidence"))
    top = F.array_max("evidence")
    probability = 1 / F.aggregate("evidence", F.lit(0.0), lambda total, e: total + F.exp(e - top))
    named = F.array(*map(F.lit, languages), F.lit(None).cast("string"))
    return best.select(
        F.col("id").alias(id_col),
        F.when(F.col("said") & (probability >= MIN_PROBABILITY),
               F.element_at(named, F.array_position("evidence", top).cast("int"))).alias("language"),
        F.when(F.col("said"), probability).alias("probability"),
        F.when(F.col("said"), F.element_at(named, F.array_position("text", F.array_max("text")).cast("int"))
               ).alias("text_language"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, its markup and its address."""
    unseen = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", F.regexp_replace("html", unseen, " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z-]+)""", 1).alias("declared"),
        F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1).alias("host"))
    return identify_language(pages, "page_id", "text", "declared", "host")
