"""Fingerprints of documents that stay alike when a text is edited.

Common words such as "the" and "of" are spread through every running text, while headings,
menus and tables have few. Each common word is an anchor: the two content words that follow it
form a signature. A fingerprint holds how many signatures a text has, and the smallest hashes of
them. Fingerprints whose sizes lie too far apart are unlike without a closer look; of the others,
the hashes estimate which share of all signatures both have.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.sources.tables import read_table

# Words of at most so many letters are common, and so are these longer ones of English, French, German and Spanish.
SHORT_WORD = 3
COMMON_WORDS = ("that", "this", "with", "from", "have", "were", "they", "which", "their", "dans", "pour", "avec", "cette", "sont",
                "nicht", "eine", "einen", "einer", "sich", "auch", "para", "como", "pero", "este", "esta")
# Hashes that a fingerprint keeps; with all signatures kept, the likeness is exact.
KEPT_HASHES = 128
# Smallest likeness that is told from none.
MIN_LIKENESS = 0.02
# Runs of documents for each shuffle partition when neighbours are brought together.
RUNS_PER_PARTITION = 4


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signatures(text: Column) -> Column:
    """Distinct hashes of the word pairs that follow the anchors of a text, ascending.

    The start of a text is an anchor too. A text without content words has its whole wording as its
    one signature; an empty text has none.
    """
    def code(word: Column) -> Column:
        common = (F.length(word) <= SHORT_WORD) | word.isin(*COMMON_WORDS)
        return F.when(common, F.lit(0)).otherwise(F.hash(word))

    def chain(codes: Column) -> Callable[[Column, Column], Column]:
        def at(i: Column, ahead: int) -> Column:
            return F.nullif(F.get(codes, i + ahead), F.lit(0))

        return lambda c, i: F.when((c == 0) & (F.get(codes, i + 1) != 0), F.hash(
            F.get(codes, i + 1), F.coalesce(at(i, 2), at(i, 3), at(i, 4), F.lit(0))))

    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    coded = F.concat(F.array(F.lit(0)), F.transform(words, code))
    found = let(coded, lambda codes: F.array_compact(F.transform(codes, chain(codes))))
    whole = F.when(text == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(F.lower(text))))
    return let(found, lambda s: F.when(F.size(s) == 0, whole).otherwise(F.sort_array(F.array_distinct(s))))


def sketch(text: Column) -> Column:
    """``(size, hashes)``: the number of signatures and the smallest of them."""
    return let(signatures(text), lambda s: F.struct(F.size(s).alias("size"), F.slice(s, 1, KEPT_HASHES).alias("hashes")))


def fingerprint_text(print_: Column) -> Column:
    """A sketch as text: its size, then its hashes in eight hexadecimal digits each."""
    digits = F.transform(print_["hashes"], lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.concat_ws(":", print_["size"].cast("string"), F.lower(F.array_join(digits, "")))


def likeness(a: Column, b: Column) -> Column:
    """Shared signatures of two sketches as a share of all, from 0 to 1; two empty texts are alike.

    Sizes alone bound it: where that bound is below ``MIN_LIKENESS`` nothing is compared.
    """
    bound = F.least(a["size"], b["size"]) / F.greatest(a["size"], b["size"])
    smallest = F.slice(F.sort_array(F.array_union(a["hashes"], b["hashes"])), 1, KEPT_HASHES)
    # Of the smallest hashes of both together, each sketch holds all that its text has.
    share = let(smallest, lambda s: F.size(F.array_intersect(F.array_intersect(s, a["hashes"]), b["hashes"])) / F.size(s))
    return (F.when(F.greatest(a["size"], b["size"]) == 0, F.lit(1.0)).when(bound < MIN_LIKENESS, F.lit(0.0)).otherwise(share))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, hashes, fingerprint)`` for each row; a NULL text counts as empty."""
    made = docs.select(id_col, sketch(F.coalesce(text_col, F.lit(""))).alias("print"))
    return made.select(id_col, "print.*", fingerprint_text(F.col("print")).alias("fingerprint"))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: its value in the row with the next larger id, and for the last row in the first.

    Rows are dealt into runs of neighbouring ids, so no task sees them all. The first row of each run
    goes to the run before as well, and the very first to the last run.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = RUNS_PER_PARTITION * partitions
    cuts = docs.agg(F.percentile_approx(id_col, [i / runs for i in range(runs)], 10 * runs)).first()[0] or []
    starts = sorted(set(cuts))
    if not starts:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    known, last = F.lit(starts), len(starts) - 1

    def search(run: Column, step: Column) -> Column:
        return F.when(F.get(known, run + step) <= F.col(id_col), run + step).otherwise(run)

    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))])
    run = F.aggregate(steps, F.lit(0), search)
    before = F.when(F.get(known, F.col("_run")) == F.col(id_col), F.when(F.col("_run") == 0, F.lit(last)).otherwise(F.col("_run") - 1))
    dealt = (docs.withColumn("_run", run)
             .withColumn("_place", F.explode(F.array_compact(F.array(
                 F.struct(F.col("_run").alias("run"), F.lit(False).alias("copy")),
                 F.when(before.isNotNull(), F.struct(before.alias("run"), F.lit(True).alias("copy"))))))))
    order = Window.partitionBy("_place.run").orderBy("_place.copy", id_col)
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_place.copy")).drop("_run", "_place"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the fingerprint of each of ``documents`` survives an edit, and how unlike its neighbour's it is.

    The edit replaces the last quarter of a text by the beginning of the next document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", text.alias("text"), sketch(text).alias("print"))
    n = F.length("text").cast("long")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n.cast("int") - cut), F.substring("next_text", F.lit(1), cut))
    both = with_next(docs, "doc_id", ["text", "print"]).select(
        "doc_id", n.alias("n_chars"), "print", "next_print",
        let(edited, lambda t: F.struct(F.sha2(t.cast("binary"), 256).alias("sha256"), sketch(t).alias("print"))).alias("edited"))
    return both.select(
        "doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"), fingerprint_text(F.col("print")).alias("fingerprint"),
        fingerprint_text(F.col("edited.print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited.print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
