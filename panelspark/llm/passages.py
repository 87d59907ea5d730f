"""Removal of passages that occur earlier in the corpus, to the word.

Every run of ``size`` words that has occurred before, in a document of smaller id or earlier in the
same one, loses its words. The reference is the corpus itself, so it can't be broadcast; instead:

1. Each window of words is represented by the rarest-hashed short run inside it (its anchor). Equal
   windows have equal anchors, and neighbouring windows mostly share one, so a stretch of windows
   travels as one row to where its anchor's other occurrences are.
2. There all but the first occurrence of each window go. Frequent anchors are spread over several
   tasks; what is first in its task is compared once more, by window.
3. The repeated stretches of a document are joined to its text and their words cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shared import stored
from panelspark.llm.words import mix, ranges_hash, texts

ANCHOR = 10  # words of an anchor
STRETCH = 256  # most windows in a row
BYTES = 6  # of a window's hash; its anchor's 64 bits are compared too
TRACKED = 1 << 14  # candidates for frequent anchors that a task remembers
SHARE = 1 << 11  # occurrences of an anchor that one task gets
MOST_SEEN = 1 << 20  # windows of one anchor that a task remembers
LAST = (1 << 63) - 1


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick(values[i:i + width]) for each i; the result is shorter by width - 1."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:len(values) - reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _stretches(words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of every window, which of them begin a stretch with one anchor, and those anchors."""
    hashes = words.hashes()
    starts, windows = words.windows(hashes, size)
    if not len(starts):
        return starts, windows, starts, windows
    at = np.arange(len(hashes) - ANCHOR + 1)
    anchors = _sliding(ranges_hash(hashes, at, at + ANCHOR), size - ANCHOR + 1, np.minimum)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)
    length = np.arange(len(starts)) - np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
    begins = np.flatnonzero(length % STRETCH == 0)
    return starts, windows, begins, anchors[begins]


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in texts(batch["text"]):
                yield pa.RecordBatch.from_arrays([_long(_stretches(words, size)[3])], ["anchor"])
    return run


def _windows(size: int, spread: dict[int, int]):
    """Stretches of windows: anchor, part, document, place of the first window, and all hashes.

    ``spread`` says over how many parts frequent anchors are spread.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array(sorted(spread), np.int64)
        parts = np.array([spread[a] for a in known.tolist()] + [1], np.int64)
        for batch in batches:
            doc, tag = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc", "tag"))
            for low, _, words in texts(batch["text"]):
                starts, windows, begins, anchors = _stretches(words, size)
                text = np.searchsorted(words.first, starts[begins], "right") - 1
                owner, anchor = doc[low + text], anchors.view(np.int64)
                at = np.searchsorted(known, anchor)
                tasks = np.where(np.append(known, 0)[at] == anchor, parts[at], 1)
                ends = (np.append(begins, len(starts)) * BYTES).astype(np.int32)
                packed = np.ascontiguousarray(windows.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BYTES])
                yield pa.RecordBatch.from_arrays(
                    [_long(anchor), _long(np.where(tasks > 1, 1 + owner % tasks, 0)), _long(owner),
                     _long(tag[low + text] + starts[begins] - words.first[text]),
                     pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(packed)])],
                    ["anchor", "part", "doc", "place", "windows"])
    return run


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All window hashes of a column of stretches, and how many each has."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    hashes = np.zeros((len(data) // BYTES, 8), np.uint8)
    hashes[:, :BYTES] = data.reshape(-1, BYTES)
    return hashes.view("<u8").ravel(), np.diff(ends) // BYTES


def _later(most_seen: int):
    """Repeated windows, from stretches sorted by anchor, part, document and place.

    Gives document, place and number of neighbouring windows that occurred before. Where a task can't
    know, since the anchor has several parts or more windows than it remembers, the first occurrence
    it saw is passed on with its hash as ``window``.
    """
    def rows(window: np.ndarray | None, doc: np.ndarray, place: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(len(doc), pa.int64()) if window is None else _long(window),
                                           _long(doc), _long(place), _long(n)], ["window", "doc", "place", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.full((4, 1), -1)
        nothing = np.empty((3, 0), np.int64)
        seen, passed_on = nothing, False  # window, document and place of first occurrences in the open group
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("anchor", "part", "doc", "place")])
            differs = np.diff(np.hstack([last, keys])) != 0
            last = keys[:, -1:]
            group = np.cumsum(differs[:2].any(axis=0))
            hashes, sizes = _unpacked(batch["windows"])
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = keys[3][row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            fresh = differs.any(axis=0)[row]  # repeated rows of a document hold the same places again
            row, place, hashes = row[fresh], place[fresh], hashes[fresh]
            if not len(row):
                continue
            window = mix(hashes + keys[0].view(np.uint64)[row]).view(np.int64)
            group, part, doc = group[row], keys[1][row], keys[2][row]
            first = np.zeros(len(row), bool)
            first[np.unique(mix(window.view(np.uint64) + group.astype(np.uint64)), return_index=True)[1]] = True
            still = group == 0
            first[still] &= ~np.isin(window[still], seen[0])

            open_ = first & ((part > 0) | (still & passed_on))
            yield rows(window[open_], doc[open_], place[open_], np.ones(open_.sum(), np.int64))
            begins = ~first
            begins[1:] &= first[:-1] | (row[1:] != row[:-1])
            stretch = np.cumsum(begins)[~first]
            yield rows(None, doc[begins], place[begins], np.bincount(stretch, minlength=1)[1:])

            if group[-1] > 0:
                seen, passed_on = nothing, False
            new = first & (group == group[-1])
            seen = np.hstack([seen, np.stack([window[new], doc[new], place[new]])])
            if seen.shape[1] > most_seen:
                if part[-1] == 0 and not passed_on:
                    yield rows(*seen, np.ones(seen.shape[1], np.int64))
                seen, passed_on = nothing, True
    return run


def _cut(size: int):
    """The words of each text that no listed window covers, and how many there were and went."""
    def run(text: pa.Array, starts: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for value, gone in zip(text, starts):
            words = (value.as_py() or "").encode().split()
            total.append(len(words))
            if gone.is_valid and len(gone):
                cover = np.zeros(len(words) + 1, np.int64)
                at, n = (gone.values.field(i).to_numpy() for i in range(2))
                np.add.at(cover, at, 1)
                np.add.at(cover, at + n + size - 1, -1)
                stays = np.cumsum(cover[:-1]) == 0
                words = [words[i] for i in np.flatnonzero(stays).tolist()]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["n_words", "n_removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """For each row of ``docs`` (as the struct ``row``): n_words, n_removed, and the words kept,
    joined by one space.

    Words covered by a run of ``size`` words that starts earlier in the corpus are removed; runs are
    judged on the input. A NULL text has no words. Repeated rows count as one document; rows that
    share a doc_id but not the text are ordered by a hash of the text. NULL doc_ids come last. An empty table gives an empty result.
    """
    text = F.col("text").cast("string")
    # The upper half of a place tells texts of one doc_id apart.
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), text.alias("text"),
                        F.coalesce(F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 34), 32), F.lit(0)).alias("tag"))
    top = keyed.select("text").mapInArrow(_anchors(size), "anchor long") \
        .agg(F.expr(f"approx_top_k(anchor, {TRACKED}, {TRACKED})").alias("top")).first()["top"] or []
    spread = {anchor["item"]: 1 + anchor["count"] // SHARE for anchor in top if anchor["count"] > SHARE}

    found = stored(keyed.mapInArrow(_windows(size, spread), "anchor long, part long, doc long, place long, windows binary")
                   .repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc", "place")
                   .mapInArrow(_later(MOST_SEEN), "window long, doc long, place long, n long"), "repeated-windows")
    heads = found.where("window is not null")
    least = heads.groupBy("window").agg(F.min(F.struct("doc", "place")).alias("least"))
    heads = heads.join(least, "window").where(F.struct("doc", "place") > F.col("least"))
    low = F.lit((1 << 32) - 1)
    gone = found.where("window is null").drop("window").union(heads.select("doc", "place", "n")) \
        .groupBy(F.col("doc").alias("_doc"), F.col("place").bitwiseAND(~((1 << 32) - 1)).alias("_tag")) \
        .agg(F.collect_list(F.struct(F.col("place").bitwiseAND(low).alias("start"), "n")).alias("_starts"))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("_doc"),
                       F.coalesce(F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 34), 32), F.lit(0)).alias("_tag"))
    # Called non-deterministic so that a filter on the result doesn't cut every text once more.
    cut = F.arrow_udf(_cut(size), "n_words long, n_removed long, kept string").asNondeterministic()
    return rows.join(gone, ["_doc", "_tag"], "left").select("row", cut("text", "_starts").alias("cut")).select("row", "cut.*")


def without_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` adjusted.

    A text that loses nothing keeps its white space. Documents of which nothing stays are dropped.
    """
    changed = F.col("n_removed") > 0
    new = {"text": F.col("kept"), "n_chars": F.length("kept")}
    return remove_repeats(docs, size).where(~changed | (F.col("kept") != "")).select([
        F.when(changed, new[f.name].cast(f.dataType)).otherwise(F.col("row")[f.name]).alias(f.name) if f.name in new
        else F.col("row")[f.name].alias(f.name) for f in docs.schema])
