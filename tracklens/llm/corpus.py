"""What the corpus operators share: word codes, and Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text that one slice of an Arrow batch holds before it is closed.
SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], text: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``most`` bytes in column ``text``; a longer text stays whole."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        part = np.cumsum(sizes) // most
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)

# Size of a bit table in 64-bit cells, unless its maker asks for another: 4 MB.
CELLS = 1 << 19


def bit_table(rows: DataFrame, column: str, cells: int = CELLS) -> np.ndarray:
    """A table with bit ``value mod size`` set for each value of a long column; ``cells`` is a power of two.

    It tells which values may be in the column, so that the others need no shuffle. At most
    ``cells`` rows reach the driver. What was shuffled to make the table is deleted at once.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    cell = F.shiftright(F.col(column).bitwiseAND(F.lit(cells * 64 - 1)), 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(F.lit(63)).cast("int"))
    conf.set(name, "true")
    try:
        found = rows.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    finally:
        conf.set(name, before)
    table = np.zeros(cells, np.int64)
    table[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the column behind a bit table may hold each of ``values``."""
    bit = values.astype(np.uint64) % np.uint64(len(table) * 64)
    return table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) != 0


class WordCodes(dict):
    """The 64-bit hash of each word as bytes, remembered while at most ``most`` words are held."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; no text has none."""
    return text.encode().lower().split() if text else []


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly: two rounds of multiply and shift."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(32))


def shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` words; a shorter sequence is one run, and nothing has none."""
    if len(codes) == 0:
        return codes
    width = min(width, len(codes))
    runs = len(codes) - width + 1
    out = np.full(runs, width, np.uint64)
    for i in range(width):
        out = mixed(out + codes[i:i + runs])
    return out
