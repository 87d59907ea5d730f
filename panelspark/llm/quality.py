"""Quality rules: fixed limits first, then robust outliers among documents of one kind.

What is usual differs between languages and sources, so each (language, source) group gets its own
centre and covariance of a few text statistics. Both come from the half-and-more of the group whose
covariance is smallest (minimum covariance determinant), so junk cannot hide by being frequent:
starting from medians, each pass keeps the closest share of all rows and estimates again from them.
Documents far from the centre, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shared import stored
from panelspark.llm.words import BYTE, Words, mix, ranges_hash, texts

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 8
# Statistics of a text, each put on a scale where ordinary documents spread about evenly, with the
# least spread assumed for a group: smaller differences are never unusual.
FEATURES = {
    "log(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them equal to an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    ends = np.unique(np.concatenate([words.offsets[1:], breaks]))
    starts = starts[starts < len(words.data)]
    starts = starts[words.data[starts] != 10]  # empty lines hold no word
    ends = ends[np.searchsorted(ends, starts, "right")] if len(starts) else starts
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(words.offsets, starts, "right") - 1
    line = mix(ranges_hash(BYTE[words.data], starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    firsts = np.unique(line, return_index=True)[1]
    n = len(words.counts)
    lines = np.bincount(text, minlength=n)
    return lines, lines - np.bincount(text[firsts], minlength=n)


def _repeated_words(words: Words) -> np.ndarray:
    """Per text: words inside runs of eight words that the text holds at least twice."""
    starts, window = words.windows(words.hashes(), REPEAT_WINDOW)
    text = np.searchsorted(words.first, starts, "right") - 1
    _, which, times = np.unique(mix(window ^ mix(text.astype(np.uint64) + np.uint64(1))),
                                return_inverse=True, return_counts=True)
    again = starts[times[which] > 1]
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    return _per_text(np.cumsum(cover[:-1]) > 0, words.first)


def _count(text: pa.Array) -> pa.Array:
    parts = {name: [] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")}
    for _, _, words in texts(text):
        data = words.data
        starts_char = (data & 0xC0) != 0x80
        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.starts] += 1
        np.subtract.at(inside, words.ends, 1)
        lines, repeats = _lines(words)
        for name, values in (("n_words", words.counts),
                             ("word_chars", _per_text(starts_char & (np.cumsum(inside[:-1], dtype=np.int8) > 0), words.offsets)),
                             ("n_symbols", _per_text(SYMBOL[data], words.offsets)),
                             ("n_dup_lines", repeats), ("n_repeat_words", _repeated_words(words)), ("n_lines", lines)):
            parts[name].append(values)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(v).astype(np.int64) if v else [], pa.int64()) for v in parts.values()], list(parts))


def text_counts(text: Column) -> Column:
    """Counts of a text as a struct: words, their characters, symbols of ``#*$%&|<>``, lines with a
    word, such lines equal to an earlier one, and words in eight-word runs that occur repeatedly."""
    # Called non-deterministic so that a filter on the counts doesn't count every text once more.
    return F.arrow_udf(_count, COUNTS).asNondeterministic()(text.cast("string"))


def _ratio(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) / F.greatest(F.col(b), F.lit(1)), F.lit(0.0))


def _with_statistics(df: DataFrame) -> DataFrame:
    """The statistics behind ``FEATURES``, and whether a document breaks a fixed limit."""
    return df.withColumns({
        "_x": F.array(F.log(F.greatest(_ratio("word_chars", "n_words"), F.lit(1.0))),
                      F.sqrt(_ratio("n_symbols", "word_chars")), F.sqrt(_ratio("n_dup_lines", "n_lines")),
                      F.sqrt(_ratio("n_repeat_words", "n_words"))),
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))})


def _inverse(spread: pa.Array) -> pa.Array:
    """Inverses of the covariance matrices, each with the least spread added to its diagonal."""
    least = np.diag(np.square(list(FEATURES.values())))
    size = len(least)
    matrices = np.array(spread.flatten().to_numpy(zero_copy_only=False)).reshape(-1, size, size)
    inverse = np.linalg.inv(np.nan_to_num(matrices) + least)
    return pa.array(list(inverse.reshape(-1, size * size)), pa.list_(pa.float64()))


def _with_distance(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from the centre of its language and source."""
    size = range(len(FEATURES))
    away = [F.col("_x")[i] - F.col("_centre")[i] for i in size]
    joined = df.join(groups, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("distance2", sum(
        F.col("_inverse")[i * len(FEATURES) + j] * away[i] * away[j] for i in size for j in size)) \
        .drop("_lang", "_source", "_centre", "_inverse")


def _estimate(rows: DataFrame, scale: float) -> DataFrame:
    size = range(len(FEATURES))
    groups = rows.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.array(*[F.avg(F.col("_x")[i]) for i in size]).alias("_centre"),
        F.array(*[F.covar_pop(F.col("_x")[i], F.col("_x")[j]) * scale for i in size for j in size]).alias("_spread"))
    return groups.withColumn("_inverse", F.arrow_udf(_inverse, "array<double>")("_spread")).drop("_spread")


def usual_documents(counts: DataFrame, share: float = 0.75, passes: int = 5) -> DataFrame:
    """Centre and inverse covariance of every (lang, source) group of ``counts``, over all its rows.

    ``counts`` has lang, source and the fields of ``text_counts``. ``share`` of each group's rows
    form its estimate; rows that break a fixed limit are left out from the start.
    """
    rows = _with_statistics(counts).where("not base_failed")
    size = range(len(FEATURES))
    groups = rows.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.array(*[F.percentile_approx(F.col("_x")[i], 0.5) for i in size]).alias("_centre"))
    none = F.array(*[F.lit(0.0)] * len(FEATURES) ** 2)
    groups = stored(groups.withColumn("_inverse", F.arrow_udf(_inverse, "array<double>")(none)), "quality-groups")
    # The closest 75 % of normally spread rows in four dimensions have 1/1.486 of the full covariance.
    for _ in range(passes):
        near = _with_distance(rows, groups)
        limit = near.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
            F.percentile_approx("distance2", share, 1000).alias("_limit"))
        near = near.join(limit, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))) \
            .where("distance2 <= _limit").drop("_lang", "_source")
        groups = stored(_estimate(near, 1.486), "quality-groups")
    return groups


def judge(counts: DataFrame, groups: DataFrame, furthest2: float = 38.2) -> DataFrame:
    """Adds ``base_failed``, ``distance2`` and ``kept`` to rows with lang, source and text counts.

    ``furthest2`` is the largest squared distance kept; one normally spread document in ten million
    is further away. A document whose group has no estimate is kept unless a fixed limit fails it.
    """
    return _with_distance(_with_statistics(counts), groups).drop("_x").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance2") <= furthest2, F.lit(True)))


def document_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict per row of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    A NULL or blank text has no words and fails. Repeated rows are judged like any others; NULL
    languages and sources form groups of their own. An empty table gives an empty result.
    """
    counts = stored(docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
                                text_counts(F.col("text")).alias("c")).select("doc_id", "lang", "source", "c.*"), "text-counts")
    return judge(counts, usual_documents(counts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance2")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns unchanged."""
    counts = stored(docs.select("lang", "source", text_counts(F.col("text")).alias("c")).select("lang", "source", "c.*"), "text-counts")
    groups = usual_documents(counts)
    whole = docs.select(F.struct("*").alias("_row"), text_counts(F.col("text")).alias("_c"))
    judged = judge(whole.select("_row", F.col("_row.lang").alias("lang"), F.col("_row.source").alias("source"), "_c.*"), groups)
    return judged.where("kept").select("_row.*")
