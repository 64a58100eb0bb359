"""Score the quality of texts with a factorisation machine.

The features are hashed words, statistics of a text's structure, and the length its
metadata gives. The machine weighs every feature and, through a short vector for each
feature, every pair of features. It is trained on a bounded sample of labelled rows and
scores in time linear in the number of features: the sum over all pairs is half of
the squared sum minus the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.corpus import WordCodes, slices, words
from tracklens.sources.tables import read_table

WORD_SLOTS = 1 << 11
# Labelled rows that the machine is trained on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
FACTORS, ROUNDS, STEP, SHRINK = 4, 80, 0.05, 1e-4

# Kinds of bytes whose share in a text says something about it.
KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:?", "marks": b"!\"'()-",
         "signs": b"#$%&*+/<=>@[\\]^_`{|}~", "spaces": b" \t", "lines": b"\n"}
STATISTICS = [*KINDS, "length", "word_length", "distinct_words", "length_off", "bias"]
SIZE = WORD_SLOTS + len(STATISTICS)


def features(texts: list[str | None], declared: np.ndarray, codes: WordCodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of everything that isn't zero, in order of the rows."""
    rows = len(texts)
    encoded = [(t or "").encode() for t in texts]
    sizes = np.fromiter(map(len, encoded), np.int64, rows)
    raw = np.frombuffer(b"".join(e + b"\0" for e in encoded), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    table = np.zeros((rows, len(STATISTICS)))
    for i, members in enumerate(KINDS.values()):
        member = np.isin(np.arange(256), list(members))
        table[:, i] = np.add.reduceat(member[raw], starts, dtype=np.int64) / np.maximum(sizes, 1)
    said = [words(t) for t in texts]
    counts = np.fromiter(map(len, said), np.int64, rows)
    owner = np.repeat(np.arange(rows), counts)
    slots = codes.of([w for s in said for w in s]) % np.uint64(WORD_SLOTS)
    key, times = np.unique(owner * WORD_SLOTS + slots.astype(np.int64), return_counts=True)
    row, slot = np.divmod(key, WORD_SLOTS)
    value = np.log1p(times)
    value /= np.sqrt(np.bincount(row, value ** 2, rows))[row]
    characters = np.fromiter((len(t or "") for t in texts), np.int64, rows)
    table[:, len(KINDS):] = np.stack([
        np.log1p(sizes) / 10, np.minimum(sizes / np.maximum(counts, 1) / 10, 5),
        np.bincount(row, minlength=rows) / np.maximum(np.minimum(counts, WORD_SLOTS), 1),
        np.minimum(np.abs(declared - characters) / (characters + 1), 1), np.ones(rows)], axis=1)
    at, which = table.nonzero()
    row, column = np.concatenate([row, at]), np.concatenate([slot, which + WORD_SLOTS])
    value = np.concatenate([value, table[at, which]])
    order = np.argsort(row * SIZE + column)
    return row[order], column[order], value[order]


def _with_length(docs: DataFrame, id_col: str, text_col: str, length_col: str | None) -> DataFrame:
    declared = F.col(length_col) if length_col else F.lit(None)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(declared.cast("double"), F.length(text_col).cast("double"), F.lit(0.0)).alias("declared"))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  length_col: str | None = "n_chars", label_col: str = "quality", may_learn: Column | None = None,
                  most: int = TRAINING_ROWS) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, weights and factors, learnt from at most ``most`` labelled rows.

    Rows with a null or other label than 0 and 1 teach nothing. With no labelled row, or
    labels of one kind only, the intercept alone gives the share of good rows (a half if
    there is none).
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).where(F.lit(True) if may_learn is None else may_learn)
    chosen = (chosen.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    sample = _with_length(docs, id_col, text_col, length_col).join(F.broadcast(chosen), on="id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for part in slices(batches, text=0):
            row, column, value = features(part.column(0).to_pylist(), part.column(1).to_numpy(), codes)
            ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(2), pa.ListArray.from_arrays(ends, pa.array(column, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(value))], names=["label", "columns", "amounts"])

    vector = F.udf(lambda columns, amounts: SparseVector(SIZE, columns, amounts), VectorUDT())
    rows = (sample.select("text", "declared", "label").mapInArrow(run, "label double, columns array<int>, amounts array<double>")
            .select("label", vector("columns", "amounts").alias("features")).checkpoint())
    count, good = rows.agg(F.count("label"), F.sum("label")).first()
    if not count or good in (0, count):
        share = ((good or 0) + 0.5) / (count + 1)
        return float(np.log(share / (1 - share))), np.zeros(SIZE), np.zeros((SIZE, FACTORS))
    model = FMClassifier(factorSize=FACTORS, maxIter=ROUNDS, stepSize=STEP, regParam=SHRINK, seed=7).fit(rows)
    return model.intercept, model.linear.toArray(), model.factors.toArray()


def score_quality(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray], id_col: str = "doc_id",
                  text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``(id_col, score)`` for every row: the probability of label 1, from the whole text; null counts as empty."""
    intercept, weights, factors = model
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for part in slices(batches):
            row, column, value = features(part.column(1).to_pylist(), part.column(2).to_numpy(), codes)
            total = intercept + np.bincount(row, weights[column] * value, part.num_rows)
            for factor in factors.T:
                term = factor[column] * value
                total += (np.bincount(row, term, part.num_rows) ** 2 - np.bincount(row, term ** 2, part.num_rows)) / 2
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))],
                                             names=["id", "score"])

    return (_with_length(docs, id_col, text_col, length_col).mapInArrow(run, f"id {kind}, score double")
            .withColumnRenamed("id", id_col))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two thirds of the ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(docs, train_quality(docs, labels, may_learn=~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
