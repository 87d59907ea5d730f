"""Token ids, counts and prefixes against the public libraries for the same vocabulary files."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm import tokens
from panelspark.llm.bpe import BytePairs, read_ranks, read_special

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the vocabulary files of TOKENIZER_DIR")


def made_up_texts(n=600):
    rng = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "'", "'re", "'ll", "é", "1", "!", "\x1c", "\x85", "\xa0", "\u3000", "<|endoftext|>", "<|end", "the",
             " the", "😀", "中", "\t", "ſ", "\u200b", " unusually", "zzzzqqx"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(n)] + ["", "aaaa" * 500, " " * 300 + "x"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = [(i, t) for i, t in enumerate([*made_up_texts(), None])]
    docs = spark.createDataFrame(rows, "_x int, text string")
    vocabulary = tokens.Vocabulary(spark, path)
    found = tokens.encode_documents(docs, path).withColumn("back", tokens.decoded(F.col("ids"), vocabulary)).collect()
    digests = {r["_x"]: r["d"] for r in docs.select("_x", tokens.token_digests(F.col("text"), vocabulary).alias("d")).collect()}
    for r in found:
        ids = np.array(library.encode_ordinary(r["text"] or ""), "<u4").tobytes()
        assert tuple(digests[r["_x"]]) == (len(ids) // 4, sha256(ids).hexdigest(), sha256((r["text"] or "").encode()).hexdigest())
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()


def test_counts_and_prefixes_equal_the_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, coder = Tokenizer.from_file(path), BytePairs(read_ranks(path), read_special(path))
    size = lambda texts: [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    texts = made_up_texts()
    assert [coder.count(t) for t in texts] == size(texts)
    for text in texts[:300]:
        assert coder.prefix_counts(text) == size([text[:i] for i in range(len(text) + 1)])


def test_long_texts_are_divided_where_pieces_part():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    text = "some words  and 12 more, isn't it?\n" * 60000
    coder = BytePairs(read_ranks(path), read_special(path))
    assert coder.count(text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


def test_truncation_keeps_the_longest_beginning_within_the_budget(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    vocabulary, library = tokens.Vocabulary(spark, path), Tokenizer.from_file(path)
    docs = spark.createDataFrame([("the quick brown fox  jumps",), ("",), (None,)], "text string")
    cut = [r[0] for r in docs.select(tokens.truncated(F.col("text"), vocabulary, 3)).collect()]
    assert cut[0].startswith("the quick brown") and len(library.encode(cut[0]).ids) <= 3 and cut[1:] == ["", None]


def test_digests_encode_each_text_once(spark):
    vocabulary = tokens.Vocabulary(spark, os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    found = spark.createDataFrame([("a",)], "text string").select(tokens.token_digests(F.col("text"), vocabulary).alias("d")).select("d.*")
    assert found._jdf.queryExecution().executedPlan().toString().count("run(text") == 1
