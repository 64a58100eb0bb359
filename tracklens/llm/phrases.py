"""Mine the phrases of a corpus whose words occur together far more often than apart.

The words of a corpus are nodes of a graph, and neighbouring words are joined by an edge that knows
how often they occur. The edges that leave a word, and the pieces of text that end in it, add up to
the word's own count. A phrase can only be frequent where every edge on its way is, so pieces are
cut at rare edges. What is left is counted as edges of a second graph: runs of four words, each
leading from the node of its first three words to that of its last three. Again the edges that leave
a node, and the cut pieces that end in it, add up to its count. A node that passes nearly all of its
count on to one edge lies on an unbranched path, and gives way to the longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.llm.corpus import WordCodes, mixed, slices
from tracklens.sources.tables import read_table

# Occurrences that a phrase needs.
MIN_COUNT = 30
# A phrase gives way to a longer one that has this share of its occurrences, in hundredths.
PATH_SHARE = 80
PHRASES_A_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

# A-Z in lower case, and every mark that ends a piece of text as a byte that UTF-8 never uses.
END = b"\xff"
PIECE_BYTES = bytes(END[0] if b in b".,;:!?\n\v\f\r" else b for b in range(256)).lower()

# Bits for each frequent pair in the table that tells which pairs may be frequent, and the most bits it gets.
# A fuller table lets more rare pairs through; their phrases are counted and found rare later.
BITS_A_PAIR, MOST_BITS = 16, 1 << 28
# Bytes of text whose words are held at once.
SLICE_BYTES = 3 << 20


def part(phrase: str, words: Column | int) -> Column:
    """The first so many words of a phrase, or its last if ``words`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), F.lit(words) if isinstance(words, int) else words)


def pair_codes(lang: str, words: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A 64-bit code for each pair of word codes within a language."""
    return mixed(mixed(words + np.uint64(WordCodes()[lang.encode()])) + after)


def _may_be_frequent(pairs: DataFrame) -> np.ndarray:
    """A bit table of ``(lang, phrase)`` rows with two words each."""
    size = 1 << 10
    while size < min(pairs.count() * BITS_A_PAIR, MOST_BITS):
        size *= 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            said = [(lang, *phrase.encode().split(b" ")) for lang, phrase in zip(*(batch.column(i).to_pylist() for i in (0, 1)))]
            found = [pair_codes(lang, codes.of([a]), codes.of([b]))[0] % np.uint64(size) for lang, a, b in said]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.int64))], ["bit"])

    bit = F.call_function("shiftleft", F.lit(1).cast("short"), F.col("bit").bitwiseAND(F.lit(7)).cast("int"))
    cells = (pairs.select("lang", "phrase").mapInArrow(run, "bit long").groupBy(F.shiftright("bit", 3).alias("cell"))
             .agg(F.bit_or(bit.cast("short")).alias("bits")).toPandas())  # at most a row for each byte of the table
    table = np.zeros(size // 8, np.uint8)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table


def _counted(words: pa.Array, *columns: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct rows of word numbers as phrases, and how often each occurs; number 0 is no word."""
    base = len(words)
    pairs = [np.unique(a * base + b, return_inverse=True) for a, b in zip(columns[::2], columns[1::2])]
    rows = pairs[0][1] if len(pairs) == 1 else pairs[0][1] * len(pairs[1][0]) + pairs[1][1]
    rows, times = np.unique(rows, return_counts=True)
    which = [rows] if len(pairs) == 1 else np.divmod(rows, len(pairs[1][0]))
    numbers = [n for (known, _), at in zip(pairs, which) for n in np.divmod(known[at], base)]
    return pc.binary_join_element_wise(*[words.take(pa.array(n)) for n in numbers], " ", null_handling="skip"), times


def edge_counts(docs: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, times)`` of ``(lang, text)`` rows, summed over all documents.

    Without ``frequent``, every word with the one after it, or alone at the end of its piece. With the
    table of frequent pairs, every word with the three after it, or two where a piece ends or a rare
    pair follows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes()
        for batch in slices(batches, most=SLICE_BYTES):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text.encode())
            for lang, said in texts.items():
                number = {END: 0}
                data = END.join([*said, b""]).translate(PIECE_BYTES).replace(END, b" " + END + b" ").split()
                at = np.fromiter((number.setdefault(w, len(number)) for w in data), np.int64, len(data))
                at = np.concatenate([at, np.zeros(3, np.int64)])
                words = pa.array([None, *list(number)[1:]], pa.binary()).cast(pa.string())
                if frequent is None:
                    start = np.flatnonzero(at)
                    columns = [at[start], at[start + 1]]
                else:
                    codes = known.of(list(number))[at]
                    place = pair_codes(lang, codes[:-1], codes[1:]) % np.uint64(len(frequent) * 8)
                    bits = frequent[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                    joined = np.concatenate([(at[:-1] > 0) & (at[1:] > 0) & (bits > 0), [False, False]])
                    start = np.flatnonzero(joined[:-2] & joined[1:-1])
                    columns = [at[start], at[start + 1], at[start + 2], np.where(joined[start + 2], at[np.minimum(start + 3, len(at) - 1)], 0)]
                phrases, times = _counted(words, *columns)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(times, pa.int64())],
                                                 ["lang", "phrase", "times"])

    return (docs.mapInArrow(run, "lang string, phrase string, times long")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times")))


def node_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``(lang, size, phrase, times)`` of all phrases with ``min_count`` occurrences, and all words as size 0."""
    def frequent(counts: DataFrame, size: int) -> DataFrame:
        # The condition needs the sum, so that one shuffle serves this and the nodes derived from it.
        return (counts.where(F.when(F.col("times") >= min_count, F.size(F.split("phrase", " ")) == size))
                .select("lang", F.lit(size).alias("size"), "phrase", "times"))

    def nodes(edges: DataFrame, size: int) -> DataFrame:
        return edges.groupBy("lang", part("phrase", size).alias("phrase")).agg(F.sum("times").alias("times"))

    pairs = edge_counts(docs)
    words = nodes(pairs, 1)
    total = words.groupBy("lang").agg(F.sum("times").alias("times")).select("lang", F.lit(0).alias("size"), F.lit("").alias("phrase"), "times")
    short = frequent(pairs, 2).unionByName(frequent(words, 1)).unionByName(total).checkpoint()
    runs = edge_counts(docs, _may_be_frequent(short.where(F.col("size") == 2)))
    return short.unionByName(frequent(runs, 4)).unionByName(frequent(nodes(runs, 3), 3))


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                 path_share: int = PATH_SHARE, most: int = PHRASES_A_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    Words are separated by spaces and tabs, with A-Z in lower case; phrases stay between marks such
    as full stops and line ends. NULL languages count as ``und``; NULL and empty texts have no words.
    A phrase of ``a`` occurrences is cut after one of its words into parts of ``l`` and ``r``
    occurrences, where its ``score``, ``2,000,000 * a / (l + r)`` rounded down, is smallest; the
    earliest such cut counts. Output: ``lang, rank, phrase, a, l, r, n, score`` with ``n`` words in all.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = node_counts(texts, min_count).checkpoint()
    phrases = counts.where(F.col("size") >= 2).select("lang", "size", "phrase", F.col("times").alias("a"))
    # A longer phrase holds two that are one word shorter: without its last word, and without its first.
    longer = phrases.where(F.col("size") > 2).select(
        "lang", F.col("a").alias("onward"), F.explode(F.array(
            part("phrase", F.col("size") - 1), part("phrase", 1 - F.col("size")))).alias("phrase"))
    onward = longer.groupBy("lang", "phrase").agg(F.max("onward").alias("onward"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    ends = phrases.join(onward, on=["lang", "phrase"], how="left").where(
        F.col("onward").isNull() | (wide("onward") * 100 < wide("a") * path_share))
    cuts = ends.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part("phrase", F.col("k")).alias("first"),
        part("phrase", F.col("k") - F.col("size")).alias("rest"))
    known = counts.where(F.col("size") > 0)
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), on=["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), on=["lang", "rest"]))
    score = F.call_function("div", wide("a") * 2_000_000, wide("l") + wide("r")).cast("long")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    words = counts.where(F.col("size") == 0).select("lang", F.col("times").alias("n"))
    return best.join(words, on="lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language in ``documents``."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
