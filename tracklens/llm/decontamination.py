"""Find benchmark questions in a corpus, also where numbers, names or units were changed.

Every text becomes a template: numbers, units and capitalised words inside a sentence turn
into typed placeholders, and the replaced values are kept as slots. Runs of ``WINDOW``
template words are hash-joined between corpus and benchmark; runs with few literal words
are joined as written. A pair of document and item counts as a leak when enough of the
item's windows are found and the slots agree: each value of the item stands for one value
throughout an occurrence. A document may hold several, each with values of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.corpus import WordCodes, bit_table, may_hold, mixed, shingles, slices
from tracklens.sources.tables import read_table

WINDOW = 8
MIN_COVERAGE = 0.5
# Items with fewer words, such as "Yes" or "New York", stand in many texts that leak nothing.
MIN_WORDS = 4

# Units of measure that may follow a number.
UNITS = frozenset("""mm cm m km in ft yd mi mile miles metre metres meter meters inch inches foot feet mg g kg t lb lbs oz
ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks
month months year years mph kmh knots c f k degrees percent usd eur gbp dollar dollars euro euros pound pounds cent
cents""".encode().split())
NUMBER_WORD, UNIT_WORD, NAME_WORD = 1, 2, 3

SIGNS = re.compile(rb"^[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+|[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+$")
DIGIT = re.compile(rb"[0-9]")
CAPITAL, ENDS, MASK = 1 << 62, 1 << 63, (1 << 62) - 1


def literal_code(lower: bytes) -> int:
    return xxhash.xxh3_64_intdigest(lower) & MASK | 4


class LiteralWords(WordCodes):
    """For each written word: the code that it has as a literal word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        code = self[word] = literal_code(SIGNS.sub(b"", word).lower())
        return code


class TemplateWords(dict):
    """For each written word: its code, whether it starts with a capital, and whether it ends a sentence."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        bare = SIGNS.sub(b"", word)
        lower = bare.lower()
        if not bare:
            code = 0
        elif DIGIT.search(bare):
            code = NUMBER_WORD
        elif lower in UNITS:
            code = UNIT_WORD
        else:
            code = literal_code(lower)
        if code > NAME_WORD and bare[:1].isupper():
            code |= CAPITAL
        if word[-1:] in b".!?:":
            code |= ENDS
        self[word] = code
        return code


def templates(text: str | None, known: TemplateWords, begins: bool = True) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Template codes of a text's words, the text as written, and where in it each coded word stands.

    ``begins`` says whether the first word begins a sentence.
    """
    written = text.encode().split() if text else []
    codes = np.fromiter(map(known.__getitem__, written), np.uint64, len(written))
    starts = np.ones(len(codes), bool)
    starts[:1] = begins
    starts[1:] = codes[:-1] >= np.uint64(ENDS)
    name = (codes & np.uint64(CAPITAL) != 0) & ~starts
    plain = codes & np.uint64(MASK)
    template = np.where(name, np.uint64(NAME_WORD), plain)
    spoken = np.flatnonzero(template)
    return template[spoken], written, spoken


def slot_values(template: np.ndarray, written: list[bytes], spoken: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The values in the slots of each window, given by the places of its words; 0 where a word is literal."""
    values = np.zeros(len(template), np.uint64)
    used = np.unique(windows)
    for i in used[template[used] <= NAME_WORD].tolist():
        values[i] = xxhash.xxh3_64_intdigest(SIGNS.sub(b"", written[spoken[i]]).lower()) | 1
    return values[windows].view(np.int64)


def text_windows(template: np.ndarray, written: list[bytes], spoken: np.ndarray, width: int,
                 literals: LiteralWords) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words, and which of them are templates: at least half of their words are literal.

    The others are coded by their words as written.
    """
    codes = shingles(template, width)
    literal = np.concatenate([[0], np.cumsum(template > NAME_WORD)])
    is_template = 2 * (literal[width:] - literal[:-width]) >= width
    closed = np.flatnonzero(~is_template)
    if len(closed):
        words = template.copy()
        within = np.zeros(len(template) + 1, np.int64)
        np.add.at(within, closed, 1)
        np.add.at(within, closed + width, -1)
        for i in np.flatnonzero((np.cumsum(within)[:-1] > 0) & (template <= NAME_WORD)).tolist():
            words[i] = literals[written[spoken[i]]]
        out = np.full(len(closed), WINDOW + width, np.uint64)
        for i in range(width):
            out = mixed(out + words[closed + i])
        codes[closed] = out
    return codes, is_template


def _windows(docs: DataFrame, id_col: str, text_col: str, widths: list[int] | None = None, may_match=None) -> DataFrame:
    """``(id, place, window, slots, own, template)`` of the windows of each text.

    Without ``widths``, the texts are benchmark items: their windows have ``WINDOW`` words, or
    all words of a shorter text, and texts of fewer than ``MIN_WORDS`` have none. The first one comes twice if its first word would be taken
    for a name inside a sentence, with the same ``own`` code. With ``widths``, the windows of
    each width come that the bit table has. Only a ``template`` has slots.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, literals = TemplateWords(), LiteralWords()
        for part in slices(batches):
            rows, places, found, values, own, kinds = [], [], [], [], [], []

            def add(row, at, codes, is_template, owners, text, width):
                rows.append(np.full(len(at), row))
                places.append(at)
                found.append(codes[at])
                own.append(owners[at])
                kinds.append(is_template[at])
                if len(at):
                    values.extend(slot_values(*text, at[:, None] + np.arange(width)) * is_template[at][:, None])

            for row, text in enumerate(part.column(1).to_pylist()):
                read = templates(text, known)
                n = len(read[0])
                if not widths and n < MIN_WORDS:
                    continue
                for width in widths or [min(WINDOW, n)]:
                    if width > n:
                        continue
                    codes, is_template = text_windows(*read, width, literals)
                    if widths:
                        add(row, np.flatnonzero(may_hold(may_match.value, codes)), codes, is_template, codes, read, width)
                        continue
                    add(row, np.arange(len(codes)), codes, is_template, codes, read, width)
                    inside = templates(text, known, begins=False)
                    other, other_open = text_windows(*inside, width, literals)
                    if other[0] != codes[0]:
                        add(row, np.arange(1), other, other_open, codes, inside, width)
            ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
            flat = pa.array(np.concatenate(values) if values else np.zeros(0, np.int64), pa.int64())
            rows, places, found, own, kinds = (np.concatenate([np.zeros(0, dtype), *x]) for x, dtype in (
                (rows, np.int64), (places, np.int64), (found, np.uint64), (own, np.uint64), (kinds, bool)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array(places), pa.array(found.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(own.view(np.int64)), pa.array(kinds)],
                names=["id", "place", "window", "slots", "own", "template"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, place long, window long, slots array<long>, own long, template boolean")


def unsearchable_items(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The benchmark items that have too few words to be searched for, null and blank ones included."""
    found = _windows(benchmark, item_col, text_col).select(F.col("id").alias(item_col)).distinct()
    return benchmark.join(found, on=item_col, how="left_anti").select(item_col)


def _distinct(column: Column) -> Column:
    return F.size(F.collect_set(column))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
               text_col: str = "text", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``(id_col, item_col, coverage, verbatim)`` for each document that holds a benchmark item.

    ``coverage`` is the share of the item's distinct windows that the document has: of all,
    or of those that are templates, whichever is larger. ``verbatim`` says that enough of
    them are there with the same values in all slots. Items of fewer than ``WINDOW`` words
    form one window; those of fewer than ``MIN_WORDS`` are not searched for, and
    ``unsearchable_items`` lists them. Null and blank texts match nothing. Repeated documents and items each
    count once per id. An item that differs from another only in its slots is found wherever
    the other is.
    """
    items = _windows(benchmark, item_col, text_col).withColumnRenamed("id", "item").checkpoint()
    cells = docs.sparkSession.sparkContext.broadcast(bit_table(items, "window"))
    widths = sorted(r[0] for r in items.select(F.size("slots")).distinct().collect()) or [WINDOW]
    sizes = items.groupBy("item").agg(
        F.countDistinct("own").alias("size"), F.countDistinct(F.when(F.col("template"), F.col("own"))).alias("templates"),
        (F.max("place") + 1).alias("span"))
    there = _windows(docs, id_col, text_col, widths, cells)
    pairs = (there.select("id", F.col("place").alias("at"), "window", F.col("slots").alias("values"))
             .join(items.join(sizes.select("item", "span"), on="item"), on="window"))

    # Windows of one occurrence lie as far apart as in the item, or nearly so where words were added or left out:
    # then they share a stretch of one of two grids. An item in scattered parts has the whole document.
    shift, span = F.col("at") - F.col("place"), F.col("span")
    stretches = [F.lit(0).cast("long"), shift, F.floor(shift / span), F.floor(shift / span + 0.5)]
    occurrence = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), s.alias("start")) for i, s in enumerate(stretches)]))
    same, template = F.col("values") == F.col("slots"), F.col("template")
    swaps = F.filter(F.arrays_zip("slots", "values"), lambda z: z["slots"] != 0)
    scored = (pairs.select("id", "item", "own", template, same.alias("same"), swaps.alias("swaps"), occurrence.alias("occurrence"))
              .groupBy("id", "item", "occurrence").agg(
                  _distinct(F.col("own")).alias("found"), _distinct(F.when(template, F.col("own"))).alias("found_templates"),
                  _distinct(F.when(F.col("same"), F.col("own"))).alias("equal"),
                  _distinct(F.when(F.col("same") & template, F.col("own"))).alias("equal_templates"),
                  F.array_distinct(F.flatten(F.collect_set("swaps"))).alias("swaps")))
    consistent = F.size("swaps") == F.size(F.array_distinct("swaps.slots"))

    def share(name: str) -> Column:
        of_templates = F.when(F.col("templates") > 0, F.col(f"{name}_templates") / F.col("templates"))
        return F.greatest(F.col(name) / F.col("size"), of_templates)

    verbatim = share("equal") >= min_coverage
    return (scored.join(sizes, on="item").groupBy("id", "item").agg(
                F.max(share("found")).alias("coverage"), F.max(verbatim).alias("verbatim"),
                F.max(verbatim | (share("found") >= min_coverage) & consistent).alias("leaks"))
            .where("leaks").select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "verbatim"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
