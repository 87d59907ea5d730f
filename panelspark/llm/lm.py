"""Language-model scores of documents: stupid backoff over the word pairs of all other documents.

A word scores count(previous, word) / count(previous), where only other documents' pairs count, or,
if no other document has the pair, a fraction of count(word) / words. All counts are exact. The most
frequent words' counts, and those of pairs among the very commonest words, are known to every task,
so that no task has to take a common word or pair from all documents. Other pairs meet in a window
over each pair, and counts of rare words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.shared import slot_counts, stored
from panelspark.llm.words import Words, mix, texts

BACKOFF = 0.4
FREQUENT = 1 << 20  # most words whose counts every task holds; the others' are joined
COMMONEST = 1 << 10  # words whose pairs with each other are counted in one table


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words; place of the second word of each pair; and the pair's hash."""
    hashes = words.hashes(lower=True)
    second = np.ones(len(hashes), bool)
    second[words.first[:-1][words.first[:-1] < len(hashes)]] = False
    at = np.flatnonzero(second)
    return hashes, at, mix(hashes[at - 1] * np.uint64(3) + hashes[at])


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in texts(batch["text"], 1 << 23):
            word, n = np.unique(words.hashes(lower=True), return_counts=True)
            yield pa.RecordBatch.from_arrays([_long(word), pa.array(n)], ["word", "n"])


def _ended(words: np.ndarray) -> np.ndarray:
    """Sorted hashes with an end mark, for ``_find``."""
    return np.append(np.sort(words), np.uint64(2 ** 64 - 1))


def _find(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each hash's place in ``table``, or the end mark's."""
    at = np.searchsorted(table, hashes)
    at[table[at] != hashes] = len(table) - 1
    return at


def _common_slots(commonest: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for each pair of two of the commonest words, -1 for other pairs."""
    place, n = _find(commonest, hashes), len(commonest) - 1
    a, b = place[at - 1], place[at]
    return np.where((a < n) & (b < n), a * n + b, -1)


class _Known:
    """Counts that every task holds."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, commonest: np.ndarray, pairs: np.ndarray):
        self.words = _ended(words)
        self.log = np.append(np.log(counts[np.argsort(words)]), 0.0)  # 0 for words to be joined
        self.backoff = np.log(BACKOFF) - np.log(max(total, 1))
        self.commonest, self.pairs = commonest, pairs


class _Scored:
    """Words and pairs of some documents, with what the known counts say of them."""

    def __init__(self, known: _Known, words: Words, first: np.ndarray):
        self.known, self.first = known, first
        self.hashes, self.at, self.pairs = _pairs(words)
        self.place = _find(known.words, self.hashes)
        self.rare, self.count = self.place == len(known.words) - 1, known.log[self.place]
        self.gain = -self.count[self.at - 1] - self.count[self.at] - known.backoff  # by which a pair's log count betters the backoff
        self.slot = _common_slots(known.commonest, self.hashes, self.at)
        self.with_rare = self.rare[self.at - 1] | self.rare[self.at]

    def scores(self) -> np.ndarray:
        """Each document's score from its words, and from pairs of the commonest words."""
        score = self.known.backoff + self.count
        common = np.flatnonzero(self.slot >= 0)
        slot, at = self.slot[common], self.at[common]
        doc = np.searchsorted(self.first, at, "right") - 1
        _, same, own = np.unique(doc * len(self.known.pairs) + slot, return_inverse=True, return_counts=True)
        others = self.known.pairs[slot] - own[same]
        hit = others > 0
        score[at[hit]] += np.log(others[hit]) + self.gain[common[hit]]
        total = np.concatenate([[0], np.cumsum(score)])
        return total[self.first[1:]] - total[self.first[:-1]]

    def distinct(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index, document and times of each different pair of a document among the ``chosen``."""
        index = np.flatnonzero(chosen)
        cuts = np.searchsorted(self.at[index], self.first).tolist()
        found = [(doc, *np.unique(self.pairs[index[a:b]], return_index=True, return_counts=True)[1:], a)
                 for doc, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        if not found:
            return index, index, index
        return (index[np.concatenate([i + a for _, i, _, a in found])], np.repeat([x[0] for x in found], [len(x[1]) for x in found]),
                np.concatenate([x[2] for x in found]))


def _documents(known, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Scored]]:
    """Ids and words of whole documents (doc_id, texts), for about a megabyte of text at a time."""
    for batch in batches:
        lists = batch["texts"]
        flat = lists.flatten().fill_null("").cast(pa.large_string())
        ends = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
        data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
        held = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        low = 0
        while low < len(lists):
            high = max(low + 1, int(np.searchsorted(ends[held], ends[held[low]] + (1 << 20), "right")) - 1)
            cut = ends[held[low]:held[high] + 1]
            words = Words(data[cut[0]:cut[-1]], cut - cut[0])
            yield batch["doc_id"].slice(low, high - low), _Scored(known.value, words, words.first[held[low:high + 1] - held[low]])
            low = high


def _base(known):
    """Scores from known counts, with the rare words and the pairs that have one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _documents(known, batches):
            rare = np.flatnonzero(x.rare)
            words = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, x.first).astype(np.int32)), _long(x.hashes[rare]))
            index, doc, times = x.distinct(x.with_rare)
            a, b = x.at[index] - 1, x.at[index]
            pairs = pa.StructArray.from_arrays([_long(x.pairs[index]), pa.array(x.gain[index].astype(np.float32)), pa.array(times.astype(np.int32)),
                                                pa.array(x.hashes[a].view(np.int64), mask=~x.rare[a]), pa.array(x.hashes[b].view(np.int64), mask=~x.rare[b])],
                                               ["pair", "gain", "times", "a", "b"])
            pairs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int32)), pairs)
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(x.first).astype(np.int64)), pa.array(x.scores()), words, pairs],
                                             ["doc_id", "n_words", "score", "words", "pairs"])
    return run


def _frequent_pairs(known):
    """The pairs of frequent words that ``_Scored.scores`` leaves open, once for each document.

    Such a pair is named by its words' places among the known ones, which takes fewer bytes than a hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _documents(known, batches):
            index, doc, times = x.distinct(~x.with_rare & (x.slot < 0))
            at = x.at[index]
            yield pa.RecordBatch.from_arrays([pa.array(x.place[at - 1] * len(known.value.words) + x.place[at]), ids.take(pa.array(doc)),
                                              pa.array(times.astype(np.int32))], ["pair", "doc_id", "times"])
    return run


def _places(known):
    """Place and log count of the known ones among the words of a table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _find(known.value.words, batch["word"].to_numpy().view(np.uint64))
            place = place[place < len(known.value.words) - 1]
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(known.value.log[place])], ["place", "log"])
    return run


def _met(pairs: DataFrame) -> DataFrame:
    """The pairs that other documents hold too, with how often these do."""
    return pairs.withColumn("others", F.sum("times").over(Window.partitionBy("pair")) - F.col("times")).where("others > 0")


def _known_counts(docs: DataFrame, counts: DataFrame) -> _Known:
    level = F.floor(8 * F.log2("n"))
    least, held, total = 0, 0, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect(), reverse=True):
        held, total = held + row["words"], total + row["n"]
        if held > FREQUENT:
            least = max(least, row["level"] + 1)
    frequent = counts.where(level >= least).toArrow()
    words, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    commonest = _ended(words[np.argsort(-n, kind="stable")[:COMMONEST]])

    def slots(words: Words) -> np.ndarray:
        hashes, at, _ = _pairs(words)
        slot = _common_slots(commonest, hashes, at)
        return slot[slot >= 0]

    return _Known(words, n, total, commonest, slot_counts(docs, slots, COMMONEST ** 2))


def backoff_scores(docs: DataFrame) -> DataFrame:
    """Log score of every document in ``docs`` (doc_id, text; other columns are ignored) by the others.

    Returns doc_id, n_words, log_score and log_score_per_word (NULL without words). A-Z count as
    lower case. Rows of one doc_id are taken together; rows with a NULL doc_id are left out. An
    empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = stored(docs.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    known = docs.sparkSession.sparkContext.broadcast(_known_counts(docs, counts))
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        whole = docs.select("doc_id", F.array("text").alias("texts"))
    else:
        whole = stored(docs.groupBy("doc_id").agg(F.collect_list("text").alias("texts")), "whole-documents")

    base = stored(whole.mapInArrow(_base(known), "doc_id long, n_words long, score double, words array<long>, "
                                   "pairs array<struct<pair: long, gain: float, times: int, a: long, b: long>>"), "base-scores")
    n, places = len(known.value.words), counts.mapInArrow(_places(known), "place long, log double")
    frequent = _met(whole.mapInArrow(_frequent_pairs(known), "pair long, doc_id long, times int")) \
        .withColumn("a", F.expr(f"pair div {n}")).withColumn("b", F.col("pair") % n) \
        .join(F.broadcast(places.toDF("a", "log_a")), "a").join(F.broadcast(places.toDF("b", "log_b")), "b") \
        .withColumn("score", F.col("times") * (F.log("others") - F.col("log_a") - F.col("log_b") - float(known.value.backoff)))
    rare = stored(_met(base.select("doc_id", F.inline("pairs"))).withColumn("score", F.col("times") * (F.log("others") + F.col("gain"))), "rare-pairs")
    # A rare word's log count is added wherever it stands, and taken off for each pair that was met.
    uses = base.select("doc_id", F.explode("words").alias("word"), F.lit(1).alias("times")).unionByName(
        rare.select("doc_id", F.explode(F.array_compact(F.array("a", "b"))).alias("word"), (-F.col("times")).alias("times")))
    joined = uses.join(counts, "word").select("doc_id", (F.col("times") * F.log("n")).alias("score"))

    parts = base.select("doc_id", "n_words", "score")
    for more in (frequent, rare, joined):
        parts = parts.unionByName(more.select("doc_id", F.lit(0).cast("long").alias("n_words"), "score"))
    total = parts.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("log_score"))
    return total.withColumn("log_score_per_word", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
