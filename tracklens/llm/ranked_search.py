"""Find the documents that match a set of search items best, by exact integer scores.

Every document is reduced to the items' terms that it holds, the commonest term first. Documents
with equal beginnings then share the paths of a tree. Each node knows the highest count of every
term and the smallest length factor below it, and so a bound on any score there. An item walks a
tree depth first and leaves out every branch that cannot reach its best documents so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.llm.corpus import slices
from tracklens.sources.tables import read_table

# Items that one pass over the documents answers; more items take more passes.
ITEMS_A_PASS = 2000
# Documents in one tree, and in one of its leaves, where all documents are scored at once.
TREE_DOCS, LEAF_DOCS = 4096, 128
# Influence of a document's length on its score, in hundredths.
LENGTH_SHARE = 90

# A-Z in lower case; all other ASCII characters but letters and digits separate terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def _vectors(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)``: length and the searched terms of each document that has terms."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, sizes, found = [], [], []
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if said := terms_of(text):
                    ids.append(key)
                    sizes.append(len(said))
                    found.append(np.unique(np.fromiter((c for c in map(codes.get, said) if c is not None), np.int32), return_counts=True))
            ends = np.cumsum([0, *(len(t) for t, _ in found)]).astype(np.int32)
            flat = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1)]
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v, kind)) for v, kind in zip(flat, (pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<long>")


def impact(weight: np.ndarray, count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term adds to a score; it grows with its count and falls with the length factor."""
    return weight * (1_000_000_000 * count // np.maximum(1000 * count + 8 * factor, 1))


class DocumentTree:
    """Documents sorted by their terms, as a tree over runs of documents with equal beginnings."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray):
        """``vectors``: terms, numbered from the commonest on and ascending, and their counts."""
        order = sorted(range(len(ids)), key=[t.astype(">i4").tobytes() for t, _ in vectors].__getitem__)
        self.ids, self.factors, self.weights = ids[order], factors[order], weights
        self.vectors = [vectors[i] for i in order]
        self.children: list[list[int]] = []
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.least_id: list[int] = []
        self.bounds: list[np.ndarray] = []
        self._grow(0, len(order), 0)

    def _grow(self, start: int, end: int, depth: int) -> tuple[int, np.ndarray, int]:
        """Add the node of documents ``start`` to ``end``, which share ``depth`` terms; its number, counts and factor."""
        node = len(self.children)
        self.children.append([])
        self.bounds.append(self.weights)
        self.least_id.append(int(self.ids[start:end].min()))
        most = np.zeros(len(self.weights), np.int64)
        if end - start <= LEAF_DOCS:
            least = int(self.factors[start:end].min())
            for terms, counts in self.vectors[start:end]:
                most[terms] = np.maximum(most[terms], counts)
            held = np.flatnonzero(most)
            row = np.zeros(len(most), np.int64)
            row[held] = np.arange(1, len(held) + 1)
            scores = np.zeros((len(held) + 1, end - start), np.int64)
            for i, (terms, counts) in enumerate(self.vectors[start:end]):
                scores[row[terms], i] = impact(self.weights[terms], counts, self.factors[start + i])
            self.leaves[node] = self.ids[start:end], row, scores
        else:
            least = None
            for a, b, shared in self._branches(start, end, depth):
                child, below, factor = self._grow(a, b, shared)
                self.children[node].append(child)
                most, least = np.maximum(most, below), factor if least is None else min(least, factor)
        self.bounds[node] = impact(self.weights, most, np.int64(least))
        return node, most, least

    def _branches(self, start: int, end: int, depth: int) -> list[tuple[int, int, int]]:
        """Runs of documents with the same next term; neighbours that fit into one leaf stay together."""
        while True:
            following = np.array([t[depth] if len(t) > depth else -1 for t, _ in self.vectors[start:end]])
            cuts = [start, *(np.flatnonzero(np.diff(following)) + start + 1).tolist(), end]
            if len(cuts) > 2:
                break
            if following[0] < 0:  # equal vectors
                return [(a, min(a + LEAF_DOCS, end), depth) for a in range(start, end, LEAF_DOCS)]
            depth += 1
        runs: list[tuple[int, int, int]] = []
        for a, b in zip(cuts, cuts[1:]):
            if runs and b - runs[-1][0] <= LEAF_DOCS:
                runs[-1] = runs[-1][0], b, depth
            else:
                runs.append((a, b, depth + 1))
        return runs

    def search(self, terms: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Bring this tree's documents into ``best``, a heap of at most ``k`` ``(score, -id)``."""
        bounds = self._stacked()[:, terms].sum(axis=1).tolist()
        stack = [0]
        while stack:
            node = stack.pop()
            if bounds[node] <= 0 or len(best) == k and (bounds[node], -self.least_id[node]) < best[0]:
                continue
            if node not in self.leaves:
                stack.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            ids, row, scores = self.leaves[node]
            total = scores[row[terms]].sum(axis=0)
            for i in np.flatnonzero(total >= max(best[0][0] if len(best) == k else 1, 1)).tolist():
                found = int(total[i]), -int(ids[i])
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)

    def _stacked(self) -> np.ndarray:
        if isinstance(self.bounds, list):
            self.bounds = np.stack(self.bounds)
        return self.bounds


def _pass(docs: DataFrame, items: dict, k: int) -> DataFrame:
    """``(item, id, score)``: the best documents of every task for each of ``items``, ids and their terms."""
    words = sorted(set().union(*items.values()))
    vectors = _vectors(docs, {w: i for i, w in enumerate(words)}).checkpoint()
    n, total = vectors.agg(F.count("id"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(words), np.int64)
    for term, times in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # a row for each word at most
        held[term] = times
    rank = np.empty(len(words), np.int64)
    common = np.lexsort((np.arange(len(words)), -held))
    rank[common] = np.arange(len(words))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in held[common].tolist()], np.int64)
    place = {w: i for i, w in enumerate(words)}
    asked = [rank[[place[w] for w in said]] for said in items.values()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(start, TREE_DOCS)
                ids, sizes = (part.column(i).to_numpy() for i in (0, 1))
                vectors = []
                for terms, counts in zip(part.column(2), part.column(3)):
                    terms = rank[terms.values.to_numpy()]
                    by = np.argsort(terms)
                    vectors.append((terms[by], counts.values.to_numpy()[by]))
                factors = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * s * n // total for s in sizes.tolist()], np.int64)
                tree = DocumentTree(ids, factors, vectors, weights)
                for terms, found in zip(asked, best):
                    tree.search(terms, found, k)
        rows = [(i, -key, score) for i, found in enumerate(best) for score, key in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item", "id", "score"])

    return vectors.mapInArrow(run, "item long, id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_col, rank, id_col, score``.

    Equal scores rank by ascending id, a long. Rows of ``items`` with one id count as one item of all
    their terms. Items and documents without terms, such as NULL or empty texts, match nothing.
    ``ITEMS_A_PASS`` items are searched at a time, each time over all documents.
    """
    spark = docs.sparkSession
    source = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    passes = max(1, math.ceil(source.count() / ITEMS_A_PASS))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"{item_col} {kind}, {id_col} long, score long")
    for number in range(passes):
        said: dict = {}
        for row in source.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            said.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        said = {key: terms for key, terms in said.items() if terms}
        if said:
            names = spark.createDataFrame(list(enumerate(said)), f"item long, {item_col} {kind}")
            found = found.unionByName(_pass(texts, said, k).join(names, on="item").select(item_col, F.col("id").alias(id_col), "score"))
    order = Window.partitionBy(item_col).orderBy(F.desc("score"), id_col)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(item_col, "rank", id_col, "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of ``documents`` that match each item of ``benchmark`` best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
