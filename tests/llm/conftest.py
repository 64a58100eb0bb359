from __future__ import annotations

import pytest

# Made up for the tests: repeated rows, blank and missing texts, one very long text, near copies and odd characters.
LINE = "the quick brown fox jumps over the lazy dog while seven small owls watch from a tall dark tree near the river"
TEXTS = [LINE, LINE, LINE + " bank", LINE.upper(), None, "", " \n\t ", "one", "two words", "é漢字😀 \x00 <|im_end|>\n<\\|",
         "x" * 3000, " ".join(f"word{i % 700}" for i in range(20_000)), LINE[:60] + " and then something else came up " + LINE[30:],
         "Licensed under the Apache licence, version 2.0!\nmore text", "the the the the the the"]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts, with columns named like the ones that operators work with."""
    rows = [(i, t, None if i % 4 == 0 else "en", f"src{i % 2}", len(t or ""), i, "key") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id long, key string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
