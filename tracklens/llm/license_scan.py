"""Find licences by looking up digests of canonical texts.

A text and a known licence are the same when their canonical forms are equal: lower case,
no copyright or title lines, one space for any punctuation or white space, and one spelling for
words that licences write in several ways. The digest of a whole text, and of each of its
lines and pairs of lines, is joined with the digests of the known texts. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.license_texts import LICENSES, NOTICES
from tracklens.sources.tables import read_table

# Spellings that mean the same in a licence, after punctuation has become a space; the second is kept.
SPELLINGS = [("licence", "license"), ("licencing", "licensing"), ("sub license", "sublicense"),
             ("non infringement", "noninfringement"), ("non commercial", "noncommercial"),
             ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("honour", "honor"),
             ("organisation", "organization"), ("authorisation", "authorization"), ("merchantibility", "merchantability"),
             ("copyright owner", "copyright holder"), ("per cent", "percent"), ("https", "http")]

# A line that names a holder: it starts with "copyright" and has a year or a sign, with the sign itself, or with "(c)"
# and has a year. Without one, "(c)" numbers a clause.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n(©]*(?:copyright\b(?=[^\n]*(?:\d{4}|\(c\)|©|\byear\b|\byyyy\b))|\(c\)(?=[^\n]*\d{4}|\s*copyright\b)|©)[^\n]*$")

# A line with nothing but the name of a short licence, which many copies leave out.
TITLE_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:the )?(?:mit|expat|isc|0bsd|(?:bsd[ -])?(?:zero|[023])[ -]clause(?: bsd)?|"
              r"(?:(?:new|revised|modified|simplified) )?bsd)(?: \"[a-z ]+\")?(?: licen[sc]e)?"
              r"[^\p{L}\p{N}\n]*(?:\([^()\n]*\)[^\p{L}\p{N}\n]*)?$")
RIGHTS_LINE = r"(?m)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"

# What follows this line tells how to apply the licence, and is often left out.
APPENDIX = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """The canonical form of a text; its lines stay apart."""
    out = F.regexp_replace(F.lower(text), f"{COPYRIGHT_LINE}|{TITLE_LINE}|{RIGHTS_LINE}", "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for other, kept in SPELLINGS:
        out = F.replace(out, F.lit(other), F.lit(kept))
    return out


def as_one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license_id, text)`` of the licences and notices that the library knows."""
    known = [*LICENSES.items(), *((name, text) for name, texts in NOTICES.items() for text in texts)]
    for file in sorted((files("tracklens.llm") / "licenses").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        known.append((name, text))
        if APPENDIX in text:
            known.append((name, text[:text.index(APPENDIX)] + APPENDIX))
    # Conditions may have bullets in place of numbers.
    known += [(name, re.sub(r"(?m)^\s*[0-9]\. ", "* ", text)) for name, text in known if name.startswith("BSD-")]
    known += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in known})]
    rows = [F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("text")) for name, text in known]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, license_id, notices)`` for every distinct id.

    ``license_id`` is set where the whole text is a known licence; ``notices`` lists the
    known texts that stand on a line or two of their own, sorted and without repeats. Where two
    known texts have the same canonical form, the smaller identifier counts. Null and
    blank texts have neither. Rows that share an id give one row for all their texts.
    """
    digests = (known.select("license_id", as_one_line(canonical(F.col("text"))).alias("line")).where(F.col("line") != "")
               .groupBy(F.sha2("line", 256).alias("digest")).agg(F.min("license_id").alias("license_id")))
    texts = docs.select(F.col(id_col).alias("id"), canonical(F.col(text_col)).alias("text"))
    texts = texts.select("id", "text", F.split("text", "\n").alias("lines"))
    units = texts.select("id", F.explode_outer(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), as_one_line(F.col("text")).alias("line"))),
        F.transform("lines", lambda t: F.struct(F.lit(False).alias("whole"), F.trim(t).alias("line"))),
        F.transform(F.arrays_zip(F.col("lines").alias("a"), F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))).alias("b")),
                    lambda t: F.struct(F.lit(False).alias("whole"), F.concat_ws(" ", F.trim(t["a"]), F.trim(t["b"])).alias("line")))
    )).alias("unit"))
    found = (units.select("id", "unit.whole", F.sha2("unit.line", 256).alias("digest"))
             .join(digests, on="digest", how="left"))
    return found.groupBy(F.col("id").alias(id_col)).agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence and licence notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"), known_licenses(spark))
