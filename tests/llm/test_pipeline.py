"""The corpus pipeline from made-up documents to token ids."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelspark.llm import ngrams, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, _ids int"


def made_up_docs():
    """Invented texts: ordinary ones, near copies, a shared passage, junk, and two texts with one doc_id."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(120)) for _ in range(200)]
    rows = dict(enumerate(texts))
    rows |= {1000 + i: text + " more" for i, text in enumerate(texts[:40])}
    rows |= {2000 + i: f"{texts[100 + i][::-1]} {passage}" for i in range(30)}
    rows |= {3000: "too short", 3001: None, 3002: "spam " * 300}
    return [(i, t, "en", f"s{i % 3}", len(t or ""), "own", i) for i, t in [*rows.items(), (7, " ".join(word() for _ in range(120)))]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files of TOKENIZER_DIR")
def test_each_stage_takes_effect(spark, tmp_path):
    spark.createDataFrame(made_up_docs(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "ids", "_ids", "ids_2"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.VOCABULARY)
    rows = result.withColumn("text", tokens.decoded(F.col("ids_2"), tokens.Vocabulary(spark, path)).cast("string")).collect()
    known = {}
    for i, text, *_ in made_up_docs():
        known.setdefault(i, []).append((text or "").split())
    assert {r["doc_id"] for r in rows} > set(range(100, 110)) and len({r["text"] for r in rows if r["doc_id"] == 7}) == 2
    for r in rows:
        assert r["ids"] == "own" and r["_ids"] == r["doc_id"] and not 1000 <= r["doc_id"] < 2000 and r["doc_id"] < 3000
        kept = r["text"].split()
        assert any(kept == words or 2000 < r["doc_id"] and kept == words[:-60] for words in known[r["doc_id"]])


def test_texts_that_share_a_doc_id_both_stay(spark):
    rows = [(1, "one two three four five six"), (2, "seven eight nine ten eleven"), (2, "one two three four five six"), (3, "a b c d e f g"),
            (3, "h i j k l m n"), (3, "h i j k l m n"), (4, ""), (4, None), (None, "a b c d e f g")]
    kept = ngrams.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[3], rows[4], rows[6], rows[7], rows[8]], key=str)


def test_an_empty_corpus_gives_no_ids(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    if "TOKENIZER_DIR" in os.environ:
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
