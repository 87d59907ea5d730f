"""Token ids and token counts of documents, for byte-level BPE vocabularies."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.bpe import BytePairs, read_ranks, read_special

_built: dict[tuple, BytePairs] = {}


class Vocabulary:
    """A vocabulary file, read once here and sent to the executors; each process builds it once."""

    def __init__(self, spark: SparkSession, path: str):
        ranks, special = read_ranks(path), read_special(path)
        self.key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
        self.content = spark.sparkContext.broadcast((ranks, special))

    def coder(self, use: str) -> BytePairs:
        """The process's own coder; one for each use, as each remembers its own results."""
        if (self.key, use) not in _built:
            _built[self.key, use] = BytePairs(*self.content.value)
        return _built[self.key, use]


def encoded(text: Column, vocabulary: Vocabulary, special: bool = False) -> Column:
    """Token ids (array<int>) of each text; NULL counts as empty. Strings of special tokens are
    ordinary text unless ``special``."""
    def run(column: pa.Array) -> pa.Array:
        coder = vocabulary.coder("encode" if special else "encode plain")
        if not special:
            coder.specials = None
        ids = [np.array(coder.encode(value.as_py() or ""), np.int32) for value in column]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
    return F.arrow_udf(run, "array<int>")(text.cast("string"))


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; NULL stays NULL."""
    def run(column: pa.Array) -> pa.Array:
        coder = vocabulary.coder("encode plain")
        return pa.array([coder.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in column], pa.binary())
    return F.arrow_udf(run, "binary")(ids)


def token_digests(text: Column, vocabulary: Vocabulary) -> Column:
    """Of each text, encoded once: n_tokens, and SHA-256 in hex of its ids and of the bytes decoded from them.

    Ids count as little-endian unsigned 32-bit integers; a NULL text as empty.
    """
    def run(column: pa.Array) -> pa.Array:
        coder, out = vocabulary.coder("encode plain"), []
        coder.specials = None
        for value in column:
            ids = coder.encode(value.as_py() or "")
            out.append((len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
        n, of_ids, of_bytes = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])
    # Called non-deterministic so that its fields don't each encode the text anew.
    return F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string").asNondeterministic()(text.cast("string"))


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of each text, special tokens in it counting as one; NULL counts as empty."""
    def run(column: pa.Array) -> pa.Array:
        coder = vocabulary.coder("count")
        return pa.array([coder.count(value.as_py() or "") for value in column], pa.int64())
    return F.arrow_udf(run, "long")(text.cast("string"))


def truncated(text: Column, vocabulary: Vocabulary, budget: int) -> Column:
    """The longest beginning of each text that needs at most ``budget`` tokens; NULL stays NULL."""
    def run(column: pa.Array) -> pa.Array:
        coder, out = vocabulary.coder("count"), []
        for value in column:
            text = value.as_py()
            if text is not None:
                counts = np.array(coder.prefix_counts(text))
                text = text[:int(np.flatnonzero(counts <= budget)[-1])]
            out.append(text)
        return pa.array(out, pa.string())
    return F.arrow_udf(run, "string")(text.cast("string"))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with a last column ``ids``, the token ids of ``text``; every other column is kept.

    If ``docs`` has a column of that name, the new one gets a number: ``ids_2``. A NULL text counts as
    empty, and an empty table gives an empty result.
    """
    taken, name, n = {c.lower() for c in docs.columns}, "ids", 1
    while name in taken:
        n += 1
        name = f"ids_{n}"
    return docs.withColumn(name, encoded(F.col("text"), Vocabulary(docs.sparkSession, path)))
