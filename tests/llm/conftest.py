"""Odd rows that every corpus operator has to take."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table with clashing extra columns from (doc_id, text[, source]) rows."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None, "x", 1) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, size string, kept int")

    return build


ODD = [None, "", " ", "\n", "\n\n \n", "one", "one", "two words", "a b c d e f g h i j k l", "É é ſ K ß", "tab\tand\x0bvertical\x0c\r\n end ",
       "Same line here\nOther\nSAME LINE HERE  \n", "word " * 3000, "x" * 5000, "中文 字 🙂 emoji🙂", "▁▁ a  b", "<s> </s> <|endoftext|>"]
