"""Link vectors of high cosine similarity through spherical-cap filters.

A filter is a direction; a vector passes it when their inner product exceeds a threshold,
that is, when the vector lies in the cap around the direction. Close vectors share caps
and others hardly ever do. The directions form a product code: after a random rotation
(sign flips and a Hadamard transform), a vector's two halves are compared with ``size``
random codewords each, and every pair of codewords is a direction. Only codewords that can
still reach the threshold are paired, so all exceeding directions among ``size`` squared
are listed without trying them all. Vectors are joined on their filters, and each pair is
then verified by its cosine.

Most vectors that share a cap are still far apart. So each carries a sketch of 64 bits, the
sides of random planes on which it lies, and pairs whose sketches differ in too many bits are
dropped inside the join, before anything about them is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import acos, ceil, comb, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.operators.graph import connected_components
from tracklens.sources.tables import read_table

MIN_COSINE = 0.95
# Independent codes, and how many filters of each a vector passes on average when a code has 256 words. With these,
# less than one in a hundred pairs at a cosine of 0.95 is missed, from 8 dimensions on and up to 100 million vectors.
CODES, PASSED = 8, 10.0
ROWS = 1024
# Share of the pairs at the wanted cosine that the sketches may lose.
SKETCH_LOSS = 1e-5


@lru_cache(maxsize=8)
def _code(length: int, size: int, code: int) -> tuple[np.ndarray, np.ndarray]:
    """Random signs, and two sets of ``size`` unit codewords, for vectors padded to ``length``."""
    random = np.random.default_rng([length, size, code])
    words = random.standard_normal((2, size, length // 2))
    return random.choice([-1.0, 1.0], (3, length)), words / np.linalg.norm(words, axis=2, keepdims=True)


@lru_cache(maxsize=8)
def cap_threshold(length: int, share: float) -> float:
    """The inner product that ``share`` of all directions exceed with a unit vector.

    Each half of the vector meets a codeword of half the length. One coordinate of a random unit vector
    of ``n`` dimensions has a density of ``(1 - t^2) ** ((n - 3) / 2)``; the sum of two is its convolution.
    """
    t = np.linspace(-1, 1, 4097)
    density = np.maximum(1 - t ** 2, 0) ** ((length // 2 - 3) / 2)
    both = np.convolve(density, density)
    above = np.cumsum(both[::-1])[::-1] / both.sum()
    return float(np.interp(-np.log(share), -np.log(np.maximum(above, 1e-300)), np.linspace(-2, 2, len(both)))) / sqrt(2)


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and a normalised Hadamard transform, along the rows."""
    for flips in signs:
        x = x * flips
        step = 1
        while step < x.shape[1]:
            y = x.reshape(len(x), -1, 2, step)
            x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(x.shape)
            step *= 2
        x = x / sqrt(x.shape[1])
    return x


def passed_filters(unit: np.ndarray, size: int, codes: int = CODES,
                   passed: float = PASSED) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every filter that the unit vectors in ``unit`` pass.

    Larger codes have narrower caps, which close vectors share less often; more of them are
    passed in return.
    """
    length = max(32, 1 << (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), length))
    padded[:, :unit.shape[1]] = unit
    least = cap_threshold(length, passed * sqrt(size / 256) / size ** 2)
    rows, filters = [], []
    for code in range(codes):
        signs, words = _code(length, size, code)
        turned = _rotate(padded, signs)
        left, right = turned[:, :length // 2] @ words[0].T, turned[:, length // 2:] @ words[1].T
        row, i = np.nonzero(left >= least - right.max(axis=1, keepdims=True))
        other, j = np.nonzero(right >= least - left.max(axis=1, keepdims=True))
        first, count = np.searchsorted(other, row), np.bincount(other, minlength=len(unit))[row]
        a = np.repeat(np.arange(len(row)), count)
        b = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        hit = left[row[a], i[a]] + right[row[a], j[b]] >= least
        a, b = a[hit], b[hit]
        rows.append(row[a])
        filters.append(((unit.shape[1] * codes + code) * size + i[a]) * size + j[b])
    return np.concatenate(rows), np.concatenate(filters)


@lru_cache(maxsize=64)
def _planes(dimensions: int) -> np.ndarray:
    return np.random.default_rng([dimensions, 64]).standard_normal((dimensions, 64))


def sketches(unit: np.ndarray) -> np.ndarray:
    """For each unit vector, 64 bits that tell the side of as many random planes on which it lies."""
    return np.packbits(unit @ _planes(unit.shape[1]) > 0, axis=1).view(np.int64)[:, 0]


def most_different_bits(min_cosine: float) -> int:
    """The bits in which the sketches of vectors at ``min_cosine`` differ, but for ``SKETCH_LOSS`` of them.

    A random plane parts two vectors with a probability of their angle over half a turn.
    """
    parted = acos(max(-1.0, min(1.0, min_cosine))) / pi
    more, bits = 1.0, -1
    while more > SKETCH_LOSS and bits < 64:
        bits += 1
        more -= comb(64, bits) * parted ** bits * (1 - parted) ** (64 - bits)
    return bits


def _filter_rows(vectors: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                lengths = np.array([len(v) for v in batch.column(1)])
                for length in np.unique(lengths):
                    part = batch.filter(pa.array(lengths == length))
                    x = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
                    row, passed = passed_filters(x, size)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(passed), pa.array(sketches(x)[row])],
                                                     names=["id", "filter", "sketch"])

    return vectors.select("id", "unit").mapInArrow(run, "id long, filter long, sketch long")


def candidate_pairs(classes: DataFrame, size: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(a, b)``, ``a < b``: the vectors that share a filter of codes of ``size`` words and have similar sketches."""
    filters = _filter_rows(classes, size).checkpoint()
    left, right = (filters.select("filter", F.col("id").alias(end), F.col("sketch").alias(f"sketch_{end}")) for end in "ab")
    similar = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= most_different_bits(min_cosine)
    return (left.join(right, (left["filter"] == right["filter"]) & (F.col("a") < F.col("b")) & similar)
            .select("a", "b").distinct())


def _cosines(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                x, y = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
                starts = np.cumsum([0, *(len(v) for v in batch.column(2))])[:-1]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.add.reduceat(x * y, starts))],
                                                 names=["a", "b", "cosine"])

    return pairs.select("a", "b", "x", "y").mapInArrow(run, "a long, b long, cosine double")


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, unit, digest)`` of every vector that has a direction; equal directions have equal digests of 128 bits."""
    values = F.transform(vector_col, lambda v: v.cast("double"))
    size = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, v: total + v * v))
    usable = (vectors.select(F.col(id_col).alias("id"), values.alias("values"))
              .withColumn("size", size).where((F.col("size") > 0) & (F.col("size") < float("inf"))))
    units = usable.select("id", F.transform("values", lambda v: v / F.col("size") + 0.0).alias("unit"))
    return units.withColumn("digest", F.struct(F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b")))


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = MIN_COSINE) -> tuple[DataFrame, DataFrame]:
    """``(classes, links)``: the vectors grouped by equal direction, and the links between classes.

    ``classes`` has ``id`` (the smallest of the class), the number ``n`` of its vectors and their
    ``digest``; ``links`` has ``a < b`` and ``cosine``. Vectors that are null, empty, zero, or hold null
    or non-finite components are in neither, and vectors of different lengths never link.
    """
    classes = (unit_vectors(vectors, id_col, vector_col).groupBy("digest")
               .agg(F.min("id").alias("id"), F.count("id").alias("n"), F.first("unit").alias("unit")).checkpoint())
    code_size = max(64, ceil(2 * sqrt(classes.count())))
    pairs = candidate_pairs(classes, code_size, min_cosine)
    units = classes.select("id", "unit")
    both = (pairs.join(units.select(F.col("id").alias("a"), F.col("unit").alias("x")), on="a")
            .join(units.select(F.col("id").alias("b"), F.col("unit").alias("y")), on="b")
            .where(F.size("x") == F.size("y")))
    return classes.select("id", "n", "digest"), _cosines(both).where(F.col("cosine") >= min_cosine).checkpoint()


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every distinct id: see ``link_vectors``.

    ``n_links`` counts the other vectors at ``min_cosine`` or more, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks one vector of each component.
    Vectors that can't be compared have no links and are kept. Ids are expected to be
    unique; rows that share one count as separate vectors and give one row.
    """
    classes, links = link_vectors(vectors, id_col, vector_col, min_cosine)
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other")))
    sizes = classes.select(F.col("id").alias("other"), F.col("n").alias("others"))
    linked = ends.join(sizes, on="other").groupBy("id").agg(F.sum("others").alias("others"))
    groups = connected_components(links, "a", "b").withColumnRenamed("vertex", "id")
    known = classes.join(linked, on="id", how="left").join(groups, on="id", how="left").select(
        "digest", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = (unit_vectors(vectors, id_col, vector_col).select(F.col("id").alias("vec"), "digest").join(known, on="digest")
             .groupBy("vec").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    ids = vectors.select(F.col(id_col).cast("long").alias("vec")).distinct()
    component = F.coalesce("component_id", "vec")
    return ids.join(found, on="vec", how="left").select(
        F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, whatever their labels."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))
