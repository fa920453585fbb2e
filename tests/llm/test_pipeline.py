"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_corpus_jobs import tokenizer_file


def test_one_of_many_equal_documents_survives(spark, tmp_path):
    tokenizer_file("word_bpe_49k.json")
    # The texts are made up for the test.
    rng = random.Random(3)
    text = lambda: "\n".join(" ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(12)) for _ in range(4))
    copied = text()
    rows = [(i, copied if i < 12 else text(), "en", "web") for i in range(30)]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert packed == {0, *range(12, 30)}


def test_stages_keep_odd_rows_and_clashing_columns(spark, tmp_path):
    """Columns named like those that the operators add come through as they were."""
    rng = random.Random(5)
    # The texts are made up for the test.
    texts = [" ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(60)) for _ in range(12)]
    rows = [(i, t, None if i % 4 == 0 else "web", -i, -i, -i, -i) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (90, None, "web", 0, 0, 0, 0), (91, "", None, 0, 0, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, kept int, n_words int, n_lines int")
    spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for part in (docs, docs.where("doc_id < 0")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, part, str(tmp_path))
            assert out.columns == docs.columns, name
            found = {tuple(r) for r in out.fillna("", "text").collect()}
            assert found <= {tuple(r) for r in part.fillna("", "text").collect()}, name
            assert {r[0] for r in found} >= ({r[0] for r in part.collect()} - {90, 91} if name != "source mix" else set()), name
        stage = corpus_pipeline.STAGES[-1][1]
        assert stage(spark, part, str(tmp_path)).count() >= part.count()
