"""Byte-level BPE against the tokenizers library, and the way back to the text."""

from __future__ import annotations

import random

import pytest
import tokenizers
from pyspark.sql import functions as F

from orderlens.llm import bpe
from tests.llm.conftest import ODD
from tests.llm.test_corpus_jobs import tokenizer_file


@pytest.fixture(scope="module")
def spec():
    return open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read()


def texts():
    rng = random.Random(2)
    letters = "aeiou hnrst'  éß中🙂1234.,\n\t"
    # Letters of Unicode 16 and later, a text of unbroken letters, and special strings.
    return [*ODD, "ꟋᲉ ꟎ ࢏", "theationing" * 400, "<|endoftext|>x<|endoftext|><|endoftext", "it's we'll I'D",
            *("".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(200))]


def test_ids_equal_the_library_and_decode_to_the_text(documents, spec):
    rows = list(enumerate(texts()))
    library = tokenizers.Tokenizer.from_str(spec)
    encoded = bpe.with_token_ids(documents(rows + rows[:3]), spec)
    got = encoded.select("doc_id", "token_ids", bpe.decoded_text(encoded, spec).alias("back")).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        text = rows[r["doc_id"]][1] or ""
        assert r["token_ids"] == library.encode(text, add_special_tokens=False).ids
        assert r["back"] == library.decode(r["token_ids"], skip_special_tokens=False) == text


def test_long_and_short_words_merge_alike(spec):
    tokenizer, rng = bpe.ByteBpe(spec, frozenset()), random.Random(3)
    for _ in range(300):
        word = "".join(rng.choices("aehinorst", k=rng.randrange(1, 60)))
        assert tokenizer._merged(word) == tokenizer._merged_long(word)


def test_broken_ids(spark, documents, spec):
    ids = spark.createDataFrame([([50256, 0, 99999999, -5],), ([127],), (None,), ([],)], "token_ids array<int>")
    assert [r[0] for r in ids.select(bpe.decoded_text(ids, spec)).collect()] == ["<|endoftext|>!", "�", "", ""]
    assert bpe.with_token_ids(documents([]), spec).count() == 0


def test_other_tokenizers_are_refused(spec):
    with pytest.raises(ValueError):
        bpe.ByteBpe(spec.replace('"add_prefix_space":false', '"add_prefix_space":true', 1).replace(
            '"add_prefix_space": false', '"add_prefix_space": true', 1), frozenset())
