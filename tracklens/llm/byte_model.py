"""Score texts with context-tree weighting over bytes.

Every byte is eight binary decisions. A decision is predicted in the context of the last
``DEPTH`` bytes, the last ``DEPTH - 1``, and so on down to none, by Krichevsky-Trofimov
estimates. Each context's weighted probability is half its own estimate and half the
product of its longer contexts', which fixes how much each depth counts.

Counts are gathered by Spark per string of context and byte. Texts are dealt into blocks
by a hash of their id; each block asks for the strings and words it has, and gets their
probabilities and counts back through joins, so no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.corpus import WordCodes, slices, words
from tracklens.sources.tables import read_table

DEPTH = 5
BLOCK_BYTES = 32 << 20
# Text that is taken apart at once; each of its bytes needs some 25 more.
SLICE = 2 << 20
# A byte that no UTF-8 text has: it stands before the first and after the last byte.
EDGE = b"\xff"
END_WORD = b" "


def strings(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number, the text's end included, and how many there are per text."""
    encoded = [(t or "").encode().lower() for t in texts]
    raw = np.frombuffer(b"".join(EDGE * DEPTH + e + EDGE for e in encoded), np.uint8).astype(np.int64)
    codes = np.zeros(len(raw) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        codes = codes << 8 | raw[i:len(raw) - DEPTH + i]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    kept = np.ones(len(codes) + DEPTH, bool)
    kept[(starts[1:, None] - 1 - np.arange(DEPTH)).ravel() + 0] = False
    return codes[kept[:len(codes)]], sizes


def word_codes(texts: list[str | None], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and of one end per text, and how many there are per text."""
    said = [words(t) + [END_WORD] for t in texts]
    return codes.of([w for s in said for w in s]).view(np.int64), np.fromiter(map(len, said), np.int64, len(said))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted to where it is accurate."""
    shifted = x + 6
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted ** 3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Log weighted probability of contexts, and the weight of their own estimate."""
    own = log_estimate(zeros, ones)
    if longer is None:
        return own, np.ones(len(own))
    weighted = np.logaddexp(own, longer) - np.log(2)
    return weighted, np.exp(own - np.log(2) - weighted)


def _subtree(keys: np.ndarray, counts: np.ndarray, top: int):
    """For each of the eight decisions: prefix and bit of each string, and per depth from ``DEPTH`` to ``top``
    the place of each string's context, its counts, log weighted probability and own weight."""
    byte = keys & 255
    for k in range(8):
        prefix, bit = 1 << k | byte >> 8 - k, byte >> 7 - k & 1
        levels, longer, below = [], None, None
        for depth in range(DEPTH, top - 1, -1):
            node = (keys >> 8 & (1 << 8 * depth) - 1) << 8 | prefix
            found, first, place = np.unique(node, return_index=True, return_inverse=True)
            ones = np.bincount(place, counts * bit, len(found))
            zeros = np.bincount(place, counts, len(found)) - ones
            if below is not None:
                longer = np.bincount(place[below[0]], below[1], len(found))
            weighted, own = _weigh(zeros, ones, longer)
            below = (first, weighted)
            levels.append((place, zeros, ones, weighted, own))
        yield prefix, bit, levels


def _by_end(counts: DataFrame) -> DataFrame:
    """Strings grouped by the last two bytes of their context."""
    return counts.withColumn("end", F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))).groupBy("end")


def string_probabilities(counts: DataFrame) -> DataFrame:
    """``(key, value)``: log10 of the probability of each string's last byte after its context.

    ``counts`` has every string that will be asked for, with how often it was learnt.
    """
    def roots(table: pa.Table) -> pa.Table:
        keys, n = table["key"].to_numpy(), table["n"].to_numpy()
        rows = []
        for prefix, _, levels in _subtree(keys, n, 2):
            place, zeros, ones, weighted, _ = levels[-1]
            first = np.unique(place, return_index=True)[1]
            rows.append((prefix[first], zeros, ones, weighted))
        prefix, zeros, ones, weighted = (np.concatenate(x) for x in zip(*rows))
        last = np.full(len(prefix), keys[0] >> 8 & 255)
        return pa.table({"last": last, "prefix": prefix, "zeros": zeros, "ones": ones, "longer": weighted})

    # Contexts of one byte and of none: at most 65,536 rows.
    short = (_by_end(counts).applyInArrow(roots, "last long, prefix long, zeros double, ones double, longer double")
             .groupBy("last", "prefix").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toPandas())
    last, prefix = short["last"].to_numpy(np.int64), short["prefix"].to_numpy(np.int64)
    zeros, ones = short["zeros"].to_numpy(float), short["ones"].to_numpy(float)
    weighted, own = _weigh(zeros, ones, short["longer"].to_numpy(float))
    one_byte = np.full((256, 256, 2), 0.5)
    one_byte[last, prefix] = np.stack([own, (ones + 0.5) / (zeros + ones + 1)], axis=1)
    zeros, ones, longer = (np.bincount(prefix, x, 256) for x in (zeros, ones, weighted))
    none = np.stack([_weigh(zeros, ones, longer)[1], (ones + 0.5) / (zeros + ones + 1)], axis=1)

    def predict(table: pa.Table) -> pa.Table:
        keys, n = table["key"].to_numpy(), table["n"].to_numpy()
        total = np.zeros(len(keys))
        for prefix, bit, levels in _subtree(keys, n, 2):
            mixed = np.full(len(keys), 0.5)
            for place, zeros, ones, _, own in levels:
                weight = own[place]
                mixed = weight * ((ones + 0.5) / (zeros + ones + 1))[place] + (1 - weight) * mixed
            for weight, estimate in (one_byte[keys[0] >> 8 & 255][prefix].T, none[prefix].T):
                mixed = weight * estimate + (1 - weight) * mixed
            total += np.log10(np.where(bit == 1, mixed, 1 - mixed))
        return pa.table({"key": keys, "value": total})

    return _by_end(counts).applyInArrow(predict, "key long, value double")


def _count(docs: DataFrame) -> DataFrame:
    """``(word, key, n)``: how often each word and string occurs in the texts to learn from."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for part in slices(batches, text=0, most=SLICE):
            texts = part.column(0).to_pylist()
            for word, keys in ((True, word_codes(texts, codes)[0]), (False, strings(texts)[0])):
                place, found = pd.factorize(keys)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), word)), pa.array(found),
                                                  pa.array(np.bincount(place))], names=["word", "key", "n"])

    return (docs.where("learn").select("text").mapInArrow(run, "word boolean, key long, n long")
            .groupBy("word", "key").agg(F.sum("n").alias("n")))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)`` for every row; log10 probabilities.

    The model learns from the rows where ``learn`` holds. A-Z count as lower case. ``score``
    is the byte model's, with the end of the text as one more byte. ``base_score`` is that of
    single words between ASCII white space and one end per text, each with half a count more
    than it has. Null texts count as empty. Repeated rows and ids stay.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = _count(docs).checkpoint()
    known = counts.where("word").agg(F.sum("n"), F.count("n")).first()
    tokens, distinct = known[0] or 0, known[1]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(1 + size // BLOCK_BYTES)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        codes, found = WordCodes(), {True: [], False: []}
        for part in slices(table.select(["block", "text"]).to_batches(), most=SLICE):
            texts = part.column(1).to_pylist()
            found[True].append(pd.unique(word_codes(texts, codes)[0]))
            found[False].append(pd.unique(strings(texts)[0]))
        keys = {word: pd.unique(np.concatenate(k)) for word, k in found.items()}
        return pa.table({"block": np.full(sum(map(len, keys.values())), table["block"][0].as_py(), np.int32),
                         "word": np.repeat([True, False], [len(keys[True]), len(keys[False])]),
                         "key": np.concatenate([keys[True], keys[False]])})

    asked = blocks.groupBy("block").applyInArrow(ask, "block int, word boolean, key long").checkpoint()
    every = (asked.where(~F.col("word")).select("key").distinct()
             .join(counts.where(~F.col("word")).select("key", "n"), on="key", how="left").fillna(0, ["n"])).checkpoint()
    values = (string_probabilities(every).withColumn("word", F.lit(False))
              .unionByName(counts.where("word").select("word", "key", F.col("n").cast("double").alias("value"))))
    answers = asked.join(values, on=["word", "key"], how="left").select("block", "word", "key", F.coalesce("value", F.lit(0.0)).alias("value"))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        codes, out = WordCodes(), []
        frame = answers.select(["word", "key", "value"]).to_pandas()
        word, string = (f.set_index("key")["value"] for f in (frame[frame["word"]], frame[~frame["word"]]))
        for part in slices(texts.select(["id", "text"]).to_batches(), most=SLICE):
            said = part.column(1).to_pylist()
            keys, n = word_codes(said, codes)
            times = word.to_numpy()[word.index.get_indexer(keys)]
            starts = np.cumsum(n) - n
            base = np.add.reduceat(np.log10((times + 0.5) / (tokens + 0.5 * (distinct + 1))), starts)
            keys, sizes = strings(said)
            total = np.add.reduceat(string.to_numpy()[string.index.get_indexer(keys)], np.cumsum(sizes) - sizes)
            out.append(pa.table({"id": part.column(0), "n_tokens": n, "n_known": np.add.reduceat((times > 0).astype(np.int64), starts),
                                 "base_score": base, "score": total}))
        return pa.concat_tables(out)

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from four fifths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
