"""Toxicity of texts: boosted trees over a few dense features, calibrated to probabilities.

The features are densities: words of a lexicon, and such words close to the second person; capitals;
punctuation; spellings that hide a word. The lexicon is learned too, from the words and beginnings of
words that labelled texts of one kind hold far more often. Each half of the labelled texts gets its
features from a lexicon of the other half, so the trees see it perform as it will on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shared import stored
from panelspark.llm.words import BYTE, SPACE, Words, mix, ranges_hash, texts

LABELLED = 20_000  # labelled texts to learn from, at most
ENTRIES = 20_000  # words and beginnings in the lexicon, at most
EVIDENCE = 10.0  # log-likelihood ratio that a lexicon entry needs
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
CLOSE = 5  # words
SECOND_PERSON = ("you your yours yourself u ur "  # English
                 "du dich dir dein deine deinen deinem deiner ihr euch euer eure "  # German
                 "tu te toi ton ta tes vous votre vos "  # French
                 "tú ti tus usted ustedes vosotros os vuestro vuestra").split()  # Spanish

# Characters as a reader takes them: lower case, digits and signs as the letters they resemble; others vanish.
READ = np.zeros(256, np.uint8)
READ[SPACE] = 32
READ[97:123] = READ[65:91] = np.arange(97, 123)
READ[128:] = np.arange(128, 256)
READ[list(b"0123456789@$")] = list(b"oizeasgtbgas")
STANDS_IN = np.isin(np.arange(256), list(b"0123456789@$"))
LETTER = READ > 32
LETTER[STANDS_IN] = False
FEATURES = ("strong words", "log strong words", "weight", "weak words", "strong words near the second person", "second person",
            "capital letters", "words in capitals", "exclamation and question marks", "other punctuation", "signs for letters",
            "letters thrice in a row", "disguised strong words")


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each range."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


class Reading:
    """Some texts as a reader takes them: words of letters only, in lower case."""

    def __init__(self, raw: Words):
        data = READ[raw.data]
        after = np.flatnonzero(raw.data[:-1] == 0xC3) + 1  # capitals like É
        after = after[(raw.data[after] >= 0x80) & (raw.data[after] <= 0x9E)]
        data[after] += 0x20
        kept = data > 0
        place = np.zeros(len(data) + 1, np.int64)
        np.cumsum(kept, out=place[1:])
        self.words, self.stands_in = Words(data[kept], place[raw.offsets]), STANDS_IN[raw.data][kept]

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words, by number, with the hash of the whole and then of each beginning."""
        starts, ends, values = self.words.starts, self.words.ends, BYTE[self.words.data]
        yield np.arange(len(starts)), ranges_hash(values, starts, ends)
        for size in BEGINNINGS:
            longer = np.flatnonzero(ends - starts > size)
            yield longer, ranges_hash(values, starts[longer], starts[longer] + size)


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each half and label each piece of a word occurs."""
    for batch in batches:
        kind = batch["kind"].to_numpy()
        for low, _, raw in texts(batch["text"]):
            reading = Reading(raw)
            owner = np.searchsorted(reading.words.first, np.arange(len(reading.words.starts)), "right") - 1
            which, hashes = (np.concatenate(x) for x in zip(*reading.pieces()))
            text = owner[which]
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            found, times = np.unique(np.stack([hashes[new].view(np.int64), kind[low + text[new]]]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(times)], ["piece", "kind", "n"])


class Lexicon:
    """Pieces of words with a weight: the logarithm of how much more often texts of label 1 hold them.

    Column 0 of ``weights`` is learned from all texts, 1 and 2 from either half alone.
    """

    def __init__(self, labelled: DataFrame):
        """``labelled`` has text and kind: 2 x half (0 or 1) + label."""
        sizes = np.zeros(4)
        for row in labelled.groupBy("kind").count().collect():
            sizes[row["kind"]] = row["count"]
        counts = labelled.select("text", "kind").mapInArrow(_count_pieces, "piece long, kind long, n long").groupBy("piece").agg(
            *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).cast("double").alias(f"n{k}") for k in range(4)])
        share = F.lit(float((sizes[1] + sizes[3]) / max(sizes.sum(), 1)))
        toxic, clean = F.col("n1") + F.col("n3"), F.col("n0") + F.col("n2")
        evidence = toxic * F.log(toxic / (toxic + clean) / share) + F.when(clean > 0, clean * F.log(clean / (toxic + clean) / (1 - share))).otherwise(0)
        chosen = counts.where((toxic > 0) & (toxic > share * (toxic + clean))).withColumn("evidence", evidence) \
            .where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "piece").limit(ENTRIES).toPandas()
        pieces = chosen["piece"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(pieces)
        self.pieces = pieces[order]
        n = chosen[["n0", "n1", "n2", "n3"]].to_numpy(np.float64)[order].reshape(-1, 4)
        both = [(n[:, 0] + n[:, 2], n[:, 1] + n[:, 3], sizes[0] + sizes[2], sizes[1] + sizes[3])]
        parts = both + [(n[:, 2 * half], n[:, 2 * half + 1], sizes[2 * half], sizes[2 * half + 1]) for half in (0, 1)]
        self.weights = np.stack([np.where(t > 1, np.log((t + 0.5) / (all_t + 1)) - np.log((c + 0.5) / (all_c + 1)), 0)
                                 for c, t, all_c, all_t in parts], 1)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.pieces >> np.uint64(44)] = True
        self.second_person = np.array([self._hash(word) for word in SECOND_PERSON], np.uint64)

    @staticmethod
    def _hash(word: str) -> np.uint64:
        data = np.frombuffer(word.encode(), np.uint8)
        return ranges_hash(BYTE[data], np.array([0]), np.array([len(data)]))[0]

    def features(self, raw: Words, source: np.ndarray) -> np.ndarray:
        """``FEATURES`` of each text, with the column of ``weights`` that ``source`` names for it."""
        reading = Reading(raw)
        words = reading.words
        owner = np.searchsorted(words.first, np.arange(len(words.starts)), "right") - 1
        weight, whole = np.zeros(len(words.starts)), None
        for which, hashes in reading.pieces():
            whole = hashes if whole is None else whole
            hit = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            at = np.searchsorted(self.pieces, hashes[hit])
            known = np.flatnonzero(self.pieces[np.minimum(at, len(self.pieces) - 1)] == hashes[hit]) if len(self.pieces) else at[:0]
            which = which[hit[known]]
            weight[which] = np.maximum(weight[which], self.weights[at[known], source[owner[which]]])
        strong, addressed = weight >= 3, np.isin(whole, self.second_person)
        near = np.zeros(len(weight) + 1, np.int64)
        at = np.flatnonzero(addressed)
        np.add.at(near, np.maximum(at - CLOSE, words.first[owner[at]]), 1)
        np.add.at(near, np.minimum(at + CLOSE + 1, words.first[owner[at] + 1]), -1)
        near = np.cumsum(near[:-1]) > 0
        data, first, last = raw.data, words.first[:-1], words.first[1:]
        signs = _sums(reading.stands_in, words.starts, words.ends)
        thrice = np.zeros(len(words.data), bool)
        thrice[2:] = (words.data[2:] == words.data[1:-1]) & (words.data[2:] == words.data[:-2]) & (words.data[2:] > 96)
        mixed = (signs > 0) & (signs < words.ends - words.starts)
        capital = (data >= 65) & (data < 91)
        in_words = _sums(capital, raw.starts, raw.ends)
        letters = _sums(LETTER[data], raw.starts, raw.ends)
        mark = np.isin(data, list(b"!?"))
        other = ~LETTER[data] & ~SPACE[data] & ~STANDS_IN[data] & ~mark
        per_text = lambda flags: _sums(flags, first, last)
        per_raw = lambda flags: _sums(flags, raw.offsets[:-1], raw.offsets[1:])
        total = np.maximum(last - first, 1)
        summed = np.concatenate([[0.0], np.cumsum(weight)])
        hits = per_text(strong)
        return np.stack([
            hits / total, np.log1p(hits), (summed[last] - summed[first]) / total, per_text((weight > 1) & ~strong) / total,
            per_text(strong & near) / total, per_text(addressed) / total, per_raw(capital) / np.maximum(per_raw(LETTER[data]), 1),
            _sums((in_words == letters) & (letters > 1), raw.first[:-1], raw.first[1:]) / np.maximum(raw.counts, 1), per_raw(mark) / total,
            per_raw(other) / total, per_text(mixed) / total, per_text(_sums(thrice, words.starts, words.ends) > 0) / total,
            per_text(strong & mixed) / total], 1)


def _features(text: Column, source: Column, lexicon) -> Column:
    def run(text: pa.Array, source: pa.Array) -> pa.Array:
        use, parts = source.to_numpy(), [np.empty((0, len(FEATURES)))]
        parts += [lexicon.value.features(words, use[low:high]) for low, high, words in texts(text)]
        flat = np.concatenate(parts).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(FEATURES), dtype=np.int32)), pa.array(flat))
    # Called non-deterministic so that a filter on the result doesn't read every text once more.
    return F.arrow_udf(run, "array<double>").asNondeterministic()(text.cast("string"), source)


@dataclass
class ToxicityModel:
    """What was learned: ``usual`` is the share of toxic texts, the score of all if there are no trees."""

    usual: float
    lexicon: object = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs`` (as the struct ``row``) with its ``score``, the probability of label 1.

        Whole texts are read; a NULL text counts as empty.
        """
        rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("_text"))
        if self.trees is None:
            return rows.select("row", F.lit(self.usual).alias("score"))
        features = array_to_vector(_features(F.col("_text"), F.lit(0), self.lexicon))
        judged = self.trees.transform(rows.select("row", features.alias("features")))
        return self.calibration.transform(_margin(judged).select("row", "margin")).select("row", F.col("calibrated").alias("score"))


def _margin(judged: DataFrame) -> DataFrame:
    return judged.withColumn("margin", vector_to_array("probability")[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> ToxicityModel:
    """Learns from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Of more than ``most`` labelled ids, those with the least hash are used. Labels that are NULL or not
    0 or 1 are ignored, and an id labelled twice counts as toxic if one label says so. If one of the
    labels is missing there is nothing to tell apart, and all texts get the share of label 1, or 0.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("kind", 2 * half + F.col("label")), "labelled-texts")
    n, toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic in (0, n):
        return ToxicityModel(toxic / max(n, 1))
    lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon(labelled))
    other_half = 2 - F.floor(F.col("kind") / 2)
    rows = stored(labelled.select(_features(F.col("text"), other_half, lexicon).alias("x"), F.col("label").cast("double").alias("label"),
                                  (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0).alias("calibrates")), "toxicity-features") \
        .withColumn("features", array_to_vector("x")).coalesce(8)
    both = {row["calibrates"] for row in rows.groupBy("calibrates").agg(F.count_distinct("label").alias("n")).where("n = 2").collect()}
    part = (lambda use: rows.where(F.col("calibrates") == use)) if len(both) == 2 else (lambda use: rows)
    trees = GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.2, seed=1).fit(part(False))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(
        _margin(trees.transform(part(True))).select("margin", "label"))
    return ToxicityModel(toxic / n, lexicon, trees, calibration)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, learned from four fifths of the labels.

    Labels of ids whose CRC-32, as text, is divisible by 5 are ``held_out``, to measure the scores by.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    scored = learn_toxicity(docs, labels.where(~held_out)).score(docs).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
