"""Encoding, formatting, licences, benchmark leaks, scores and languages on small rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tracklens.llm import byte_model, license_texts
from tracklens.llm.chat_format import format_chats, read_learnt, read_turns
from tracklens.llm.decontamination import find_leaks, unsearchable_items
from tracklens.llm.language_id import identify_language
from tracklens.llm.license_scan import known_licenses, scan_licenses
from tracklens.llm.license_texts import LICENSES
from tracklens.llm.piece_encoding import PieceEncoder, encode_pieces, read_model
from tracklens.llm.quality import FACTORS, SIZE, document_quality, features, score_quality, train_quality
from tracklens.llm.corpus import WordCodes


def test_pieces_equal_the_library(docs, no_docs):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in encode_pieces(docs, model).collect():
        assert row["ids"] == library.encode(texts[row["doc_id"]])
        assert row["decoded"] == library.decode(row["ids"])
    assert encode_pieces(no_docs, model).count() == 0


def test_merging_agrees_on_random_text():
    encoder, chance = PieceEncoder(read_model()), random.Random(1)
    symbols = [*"ab the in er▁  \n\t<s>éß漢😀", "tion", "</s>", "<0x0A>", "   "]
    texts = ["".join(chance.choices(symbols, k=chance.randrange(90))) for _ in range(3000)]
    assert [i.tolist() for i in encoder.encode(texts)] == encoder.library.encode(texts)


def test_chats_read_back(spark):
    # Made up: control strings and escapes inside the texts, missing values, and attachments.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<<|", "a<", None, "é\n\n😀", "<\\\\|"]
    rows = [(c, t, role, text) for c in (1, 2) for t, (role, text) in
            enumerate(zip(itertools.cycle(["user", "assistant", None, "a\nb<|"]), texts))]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()
    assert len(back) == 2
    for row in back:
        said = [(role or "", text or "") for c, _, role, text in rows if c == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == said
        assert row["learnt"] == "".join(text for role, text in said if role == "assistant")


def test_attachments_become_placeholders(spark):
    parts = [("text", "look: ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("odd", None, "c", 9)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                               "conv_id long, turn long, role string, text array<struct<kind:string,text:string,ref:string,units:bigint>>")
    row = format_chats(df).first()
    assert "look: <|image|><|audio|><|attachment|><|im_end|>" in row["formatted"]
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 25), ("odd", "c", 0)]


def test_licences(spark, docs, no_docs):
    mit = "Copyright (c) 2020 A. Holder\n\n" + LICENSES["MIT"].replace("sublicense", "sub-license").upper()
    more = spark.createDataFrame([(100, mit), (101, mit + " also"), (102, "Copyright law is old.")], "doc_id long, text string")
    known = known_licenses(spark)
    found = {r["doc_id"]: (r["license_id"], r["notices"]) for r in
             scan_licenses(docs.select("doc_id", "text").unionByName(more), known).collect()}
    assert len(found) == docs.count() + 3
    assert {i: f for i, f in found.items() if f != (None, [])} == {13: (None, ["Apache-2.0"]), 100: ("MIT", [])}
    assert scan_licenses(no_docs, known).count() == 0


def test_licence_files_and_headers_as_projects_have_them(spark):
    bsd = LICENSES["BSD-3-Clause"]
    folder = Path(license_texts.__file__).parent / "licenses"
    apache = (folder / "Apache-2.0.txt").read_text().replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2020 A. Holder")
    gpl = (folder / "GPL-3.0-only.txt").read_text()
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import os"""
    texts = {"MIT": "MIT License\n\nCopyright (c) 2020 A. Holder\n" + LICENSES["MIT"],
             "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, A. Holder\nAll rights reserved.\n" + bsd,
             "Apache-2.0": apache, "GPL-3.0-only": gpl,
             "apache header": 'Copyright 2020 A. Holder\n\n   Licensed under the Apache License, Version 2.0 (the "License");\n   you may not use this file except in compliance with the License.',
             "gpl header": header, "tag": "// SPDX-License-Identifier: MIT\ncode"}
    clause = "(c) You must retain"
    assert clause in apache
    texts |= {"reflowed": re.sub(r"(?<!\n)\n(?!\n)", " ", apache), "clause changed": apache.replace(clause, "(c) You may leave out"),
              "sign": "(c) 2020 A. Holder\n" + LICENSES["MIT"]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r["doc_id"]: (r["license_id"], r["notices"]) for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert (found["reflowed"][0], found["clause changed"][0], found["sign"][0]) == ("Apache-2.0", None, "MIT")
    assert all(found[name][0] == name for name in ("MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only"))
    assert found["apache header"] == (None, ["Apache-2.0"]) and found["gpl header"] == (None, ["GPL-3.0-or-later"])
    assert found["tag"] == (None, ["MIT"])


def test_leaks(spark, docs, no_docs):
    asked = "A train leaves Paris at 9 and meets Anna after 40 km so how far did the slow train from the north travel today"
    changed = asked.replace("Paris", "Rome").replace("9", "7").replace("Anna", "Otto").replace("40", "55")
    bench = spark.createDataFrame([(1, asked), (2, None), (3, "")], "item_id long, text string")
    more = spark.createDataFrame([(100, f"Before it. {asked} and after"), (101, changed), (102, "A train leaves Paris at 9.")],
                                 "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["verbatim"]) for r in
           find_leaks(docs.select("doc_id", "text").unionByName(more), bench).collect()}
    assert got == {(100, 1, True), (101, 1, False)}
    assert find_leaks(no_docs, bench).count() == 0 and find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_with_other_values_in_each_copy(spark):
    asked = "if a shop sells 48 clips in april and 48 pens in may how many of the 48 boxes did it sell by then"
    sheet = " and then ".join(asked.replace("48", n) for n in ("50", "72", "96"))
    longer = asked.replace("clips in", "clips of all kinds in")
    docs = spark.createDataFrame([(1, sheet), (2, longer)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, asked)], "item_id long, text string")
    assert {(r["doc_id"], r["verbatim"]) for r in find_leaks(docs, bench).collect()} == {(1, False), (2, True)}


def test_leaks_of_short_items_and_of_items_made_of_numbers(spark):
    short, numbers = "What is the capital of France?", "Add 12 kg 15 kg 19 kg 22 kg 31 kg 47 kg"
    docs = spark.createDataFrame([(1, f"They asked: {short} Nobody knew the answer that day."), (2, f"so {short} he said to them"),
                                  (3, f"Please do this. {numbers} and write it down"), (4, numbers.replace("1", "3"))],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, short), (2, numbers)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in find_leaks(docs, bench).collect()} == {
        (1, 1, True), (2, 1, True), (3, 2, True)}


def test_items_of_few_words_are_listed_and_not_searched(spark):
    docs = spark.createDataFrame([(1, "Yes, they said, and went to New York in 42 days."), (2, "Yes")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Yes"), (2, "New York"), (3, None), (4, "and went to New York")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in find_leaks(docs, bench).collect()] == [(1, 4)]
    assert sorted(r["item_id"] for r in unsearchable_items(bench).collect()) == [1, 2, 3]


def test_byte_model_probabilities_add_up(spark):
    """Over all next bytes, the probabilities after any context sum to one."""
    texts = ["abracadabra", "abra cadabra abra"]
    keys, n = np.unique(byte_model.strings(texts)[0], return_counts=True)
    context = int(keys[3]) >> 8
    every = {int(k): int(c) for k, c in zip(keys, n)} | {context << 8 | b: 0 for b in range(256) if context << 8 | b not in set(keys)}
    df = spark.createDataFrame(list(every.items()), "key long, n long")
    values = [r["value"] for r in byte_model.string_probabilities(df).collect() if r["key"] >> 8 == context]
    assert len(values) == 256 and sum(10 ** v for v in values) == pytest.approx(1, abs=1e-9)


def test_text_scores(docs, no_docs):
    learn = F.col("doc_id") % 3 != 0
    rows = byte_model.score_texts(docs, learn).collect()
    words = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [None] for r in docs.collect()}
    counts = Counter(w for i, said in words.items() if i % 3 for w in said)
    total = sum(counts.values())
    for row in rows:
        said = words[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in said)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(said), sum(counts[w] > 0 for w in said), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert len(rows) == docs.count() and byte_model.score_texts(no_docs, learn).count() == 0


def test_quality_uses_every_pair_of_features():
    row, column, value = features(["some text\nhere", None], np.array([14.0, 0.0]), WordCodes())
    assert set(row) == {0, 1} and column.max() < SIZE and (value != 0).all()


def test_quality_on_held_out_labels(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held = document_quality(spark, sf_dir).where("held_out").join(labels, on="doc_id").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > held["quality"].mean() + 0.03


def test_quality_of_odd_rows(docs, no_docs):
    model = 0.5, np.ones(SIZE), np.full((SIZE, FACTORS), 0.1)
    scores = score_quality(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    intercept, weights, _ = train_quality(no_docs, docs.select("doc_id", F.lit(1).alias("quality")).limit(0))
    assert intercept == 0 and not weights.any()


def test_languages(spark, docs, no_docs, sf_dir):
    rows = identify_language(docs, "doc_id", "text", "lang", "source").collect()
    assert len(rows) == docs.count()
    assert {r["doc_id"] for r in rows if r["language"] is None} >= {4, 5, 6}
    assert identify_language(no_docs, "doc_id", "text", "lang").count() == 0
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_language(known.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))), "doc_id", "text", "lang")
    hidden = found.join(known, on="doc_id").where("doc_id % 2 = 1").agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()
    assert hidden[0] > 0.98


def test_other_languages_and_noise_have_no_language(spark, sf_dir):
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: sentences in other languages, and random characters.
    texts = ["La casa vicino al fiume era molto bella e tutti gli amici della famiglia venivano spesso a trovarci.",
             "Wczoraj wieczorem poszliśmy do kina, ale film nie był tak dobry, jak się spodziewaliśmy.",
             "Вчера вечером мы пошли в кино, но фильм оказался не таким хорошим.", "昨日の夜、私たちは映画館に行きましたが、映画は良くありませんでした。",
             "".join(random.Random(1).choices([chr(i) for i in range(33, 127)], k=200))]
    other = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = identify_language(known.unionByName(other), "doc_id", "text", "lang")
    unknown = {r["doc_id"] for r in found.where("language is null").collect()}
    assert unknown == {-1, -2, -3, -4, -5}
