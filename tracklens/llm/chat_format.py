"""Chat conversations as one training text each, with loss spans and attachment references.

A turn's content is a list of typed parts. A visitor for each kind of part renders it:
text is escaped, and an image, audio clip or document becomes a placeholder whose
reference and expanded token count are recorded. Escaping puts a backslash after every
``<`` that is followed by ``|`` or a backslash, so no text can form a control string and
``unescape`` restores each text exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
PART = "kind string, text string, ref string, units bigint"

# Tokens that a model spends on one unit: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<([\\|])", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\([\\|])", "<$1")


def _visit_text(part: Column) -> Column:
    return F.coalesce(escape(part["text"]), F.lit(""))


def _visit_attachment(kind: str) -> Callable[[Column], Column]:
    return lambda part: F.lit(f"<|{kind}|>")


def _by_kind(part: Column, visits: Mapping[str, Callable[[Column], Column]], other: Column) -> Column:
    chosen = F.when(F.lit(False), other)
    for kind, visit in visits.items():
        chosen = chosen.when(part["kind"] == kind, visit(part))
    return chosen.otherwise(other)


def text_parts(text: Column) -> Column:
    """Plain text as a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("units")))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 content_col: str = "text", learn_role: str = "assistant",
                 tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation: ``conv_col, formatted, loss_spans, attachments``.

    ``content_col`` is text, or an array of parts ``(kind, text, ref, units)``. Turns stand
    in ascending order, null turn numbers first; turns that share a number are ordered by
    role and content, and repeated rows stay. Null roles, texts and part lists count as
    empty. ``loss_spans`` holds start (from 0) and length, in characters of ``formatted``,
    of what each turn of ``learn_role`` says. ``attachments`` lists every part that is not
    text in order, with its expanded token count; a kind without a visitor costs none.
    """
    content = F.col(content_col)
    if not isinstance(turns.schema[content_col].dataType, T.ArrayType):
        content = text_parts(content)
    visits = {"text": _visit_text} | {kind: _visit_attachment(kind) for kind in tokens_per_unit}
    cost = {kind: (lambda part, n=n: F.coalesce(part["units"], F.lit(1)) * n) for kind, n in tokens_per_unit.items()}
    parts = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                         F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                         F.coalesce(content, F.array().cast(f"array<struct<{PART.replace(' ', ':')}>>".replace(",:", ","))
                                    ).alias("parts"))
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<\\n")), F.lit("\n"))
    shown = parts.select(
        "conv", "turn", "role", "parts", head.alias("head"),
        F.array_join(F.transform("parts", lambda p: _by_kind(p, visits, F.lit("<|attachment|>"))), "").alias("body"),
        F.transform(F.filter("parts", lambda p: ~p["kind"].eqNullSafe("text")),
                    lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                       _by_kind(p, cost, F.lit(0).cast("bigint")).alias("tokens"))).alias("files"))
    whole = F.concat("head", "body", F.lit(END + "\n"))
    earlier = Window.partitionBy("conv").orderBy("turn", "role", "parts").rowsBetween(Window.unboundedPreceding, -1)
    placed = shown.select("conv", F.coalesce(F.sum(F.length(whole)).over(earlier), F.lit(0)).alias("start"),
                          whole.alias("whole"), "role", F.length("head").alias("skip"), F.length("body").alias("length"),
                          "files")
    chats = placed.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("start", "whole", "role", "skip", "length", "files"))).alias("turns"))
    learnt = F.filter("turns", lambda t: t["role"] == learn_role)
    return chats.select(
        F.col("conv").alias(conv_col), F.array_join("turns.whole", "").alias("formatted"),
        F.transform(learnt, lambda t: F.struct((t["start"] + t["skip"]).alias("start"), t["length"].alias("length"))
                    ).alias("loss_spans"),
        F.flatten("turns.files").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``; placeholders stay in the text."""
    whole = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda t: t != "")
    inner = F.transform(whole, lambda t: F.substr(t, F.lit(len(START) + 1)))
    return F.transform(inner, lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit("<\\n"), F.lit("\n"))).alias("role"),
        unescape(F.substr(t, F.length(F.substring_index(t, "\n", 1)) + 2)).alias("text")))


def read_learnt(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, in order, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return sizes and digests of what was read."""
    chats = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                       read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
