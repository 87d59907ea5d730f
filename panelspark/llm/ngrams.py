"""Exact Jaccard join of documents on their word n-grams (shingles).

Two sets whose Jaccard similarity reaches the threshold have at least that share of either one in
common. So if all shingles are put in one order that the documents share, the first common shingle is
among the first quarter or so of both sets (exactly: all but the least overlap, and one more). A document
writes only these as keys. Rare shingles come first in the order, so that few others have them.

Documents with a common key become candidates. Each set has a parity bit for every hash slot, about
one slot for each shingle; two sets differ at least where their bits do, which rules out most pairs.
The whole sets of the others are compared. A key held by
many documents does not give all their pairs: each is compared with the first, and only documents
that are still in different components afterwards are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shared import connected_components, discard, slot_counts, stored
from panelspark.llm.words import Words, mix, ranges_hash, texts

SLOTS = 1 << 21  # counters for shingle frequencies; they share these by hash
FILTER_SLOTS = 1 << 26  # bits of the filter that picks candidates' texts
FILTER_ROW = 1 << 15  # of these, bits in one row
KEY = np.uint64((1 << 48) - 1)  # keys only propose candidates, so they need not be whole hashes
SPREAD_LEVEL = 11  # keys of more than 2**11 documents are spread over several tasks
CROWDED = 2000  # followers of one lead that a task holds at a time


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text with fewer words than ``size`` has its whole word sequence as the only shingle.
    """
    hashes = words.hashes(lower=True)
    starts, values = words.windows(hashes, size)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = ranges_hash(hashes, words.first[short], words.first[short + 1]) ^ np.uint64(size)
        place = np.searchsorted(starts, words.first[short])
        starts, values = np.insert(starts, place, words.first[short]), np.insert(values, place, whole)
    first = np.searchsorted(starts, words.first)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[first < len(values)]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return values[new], kept[first]


def _set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per set."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _parity(values: np.ndarray) -> bytes:
    """For each hash slot, whether the set has an odd number of shingles there."""
    slots = 1 << max(3, len(values).bit_length())
    odd = np.bincount(values & np.uint64(slots - 1), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _can_reach(percent: int):
    """Whether two sets can be similar enough, by their sizes and parity bits."""
    def run(x: pa.Array, y: pa.Array, m: pa.Array, n: pa.Array) -> pa.Array:
        most = (m.to_numpy() + n.to_numpy()) * (100 - percent) // (100 + percent)
        out = []
        for a, b, differ in zip(x.to_pylist(), y.to_pylist(), most.tolist()):
            a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
            while len(b) > len(a):
                b = b[:len(b) // 2] ^ b[len(b) // 2:]
            out.append(int(np.bitwise_count(a ^ b).sum(dtype=np.int64)) <= differ)
        return pa.array(out, pa.bool_())
    return run


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _describe(size: int):
    """Rows with doc_id, hash of the text, and size, id and parity bits of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in texts(batch["text"]):
                values, first = shingle_sets(words, size)
                parity = [_parity(values[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(low, high - low).cast(pa.int64()), batch["text_hash"].slice(low, high - low), _long(np.diff(first)),
                     _long(_set_ids(values, first)), pa.array(parity, pa.binary())], ["doc_id", "text_hash", "n_shingles", "set_id", "parity"])
    return run


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Bits of each slot's count beyond what shingles that share it by chance bring together."""
    excess = np.maximum(counts - counts.mean() - 3 * np.sqrt(counts.mean()) - 1, 0)
    return np.ceil(np.log2(excess + 1)).astype(np.uint8)


def all_keys(values: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set meets every similar one, and their frequency levels.

    ``values`` are its sorted shingle hashes, ``levels`` their frequency levels.
    """
    least_common = -(-len(values) * percent // 100)
    first = np.argsort(levels, kind="stable")[:len(values) - least_common + 1]
    return values[first] & KEY, levels[first]


def _write_keys(size: int, percent: int, levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level_of = levels.value
        for batch in batches:
            for _, _, words in texts(batch["text"]):
                values, first = shingle_sets(words, size)
                ids, level = _set_ids(values, first), level_of[values & np.uint64(SLOTS - 1)]
                found = [(ids[i], *all_keys(values[a:b], level[a:b], percent))
                         for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())) if a < b]
                if not found:
                    continue
                own = np.repeat(np.array([x[0] for x in found], np.uint64), [len(x[1]) for x in found])
                keys, rank = np.concatenate([x[1] for x in found]), np.concatenate([x[2] for x in found])
                tasks = (1 << np.maximum(rank.astype(np.int64) - SPREAD_LEVEL, 0)).astype(np.uint64)
                part = np.where(tasks > 1, own % tasks + np.uint64(1), np.uint64(0))
                yield pa.RecordBatch.from_arrays([_long(keys), _long(part), _long(own)], ["key", "part", "set_id"])
    return run


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set beside the first one with its key, from rows sorted by key, part and set.

    Keys of a single set are left out, unless they are spread over several parts.
    """
    last = (None, None, None, None)  # key, part, first set and latest set of the row before
    for batch in batches:
        key, part, own = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "part", "set_id"))
        if not len(key):
            continue
        start = np.ones(len(key), bool)
        start[1:] = (key[1:] != key[:-1]) | (part[1:] != part[:-1])
        goes_on = (key[0], part[0]) == last[:2]
        start[0] = not goes_on
        at = np.maximum.accumulate(np.where(start, np.arange(len(key)), -1))
        lead = np.where(at >= 0, own[at], last[2] if goes_on else 0)
        again = np.zeros(len(key), bool)
        again[1:] = own[1:] == own[:-1]
        again[0] = goes_on and own[0] == last[3]
        keep = np.where(start, part > 0, ~again & (own != lead))
        last = (key[-1], part[-1], lead[-1], own[-1])
        yield pa.RecordBatch.from_arrays([_long(key[keep]), pa.array(part[keep] > 0), _long(lead[keep]), _long(own[keep])],
                                         ["key", "spread", "a", "b"])


def _close(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that sizes and parity bits don't rule out."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    one = stored(described.join(ids, "set_id").groupBy("set_id").agg(F.min(F.struct("n_shingles", "parity")).alias("s"))
                 .select("set_id", "s.*"), "candidates")
    both = pairs.join(one.toDF("a", "m", "x"), "a").join(one.toDF("b", "n", "y"), "b") \
        .where(100 * F.least("m", "n") >= percent * F.greatest("m", "n"))
    close = stored(both.where(F.arrow_udf(_can_reach(percent), "boolean")("x", "y", "m", "n")).select("a", "b"), "close-pairs")
    discard(one)
    return close


def _filter_bits(slots: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of column ``slot`` set."""
    bits = np.zeros((FILTER_SLOTS // FILTER_ROW, FILTER_ROW // 8), np.uint8)
    number = F.col("slot") + 1  # Spark's bitmaps count from one
    rows = slots.groupBy(F.bitmap_bucket_number(number).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    for row in rows.toLocalIterator():
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _similar(pairs: DataFrame, described: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose whole sets reach the threshold."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = described.select("set_id", "doc_id").join(ids, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    # Only candidates' texts are worth reading again. The few others whose bit is set find no pair.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SLOTS)).alias("slot")
    picked = docs.sparkSession.sparkContext.broadcast(_filter_bits(wanted.select(slot)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = picked.value
        for batch in batches:
            slots = batch["slot"].to_numpy()
            batch = batch.filter(pa.array((bits[slots >> 3] >> (slots & 7) & 1).astype(bool)))
            for _, _, words in texts(batch["text"]):  # about a megabyte of text at a time: a set is larger than its text
                values, first = shingle_sets(words, size)
                found = pa.RecordBatch.from_arrays(
                    [_long(_set_ids(values, first)), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), _long(values))], ["set_id", "shingles"])
                yield found.take(pa.array(np.unique(found["set_id"].to_numpy(), return_index=True)[1]))

    whole = stored(docs.where("doc_id is not null").select("text", slot).mapInArrow(sets, "set_id long, shingles array<long>"), "candidate-sets")
    both = pairs.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
    both = both.select("a", "b", F.size("x").alias("m"), F.size("y").alias("n"), F.size(F.array_intersect("x", "y")).alias("i"))
    similar = stored(both.where(100 * F.col("i") >= percent * (F.col("m") + F.col("n") - F.col("i"))).select("a", "b").distinct(), "similar")
    discard(whole)
    return similar


def _among_followers(pairs: DataFrame, links: DataFrame, described: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of sets with the same lead that can be similar and aren't in one component yet.

    ``pairs`` has each set (b) beside the leads (a) of its keys, so sets that share a key share a
    lead. They are compared by parity bits inside the tasks; only close pairs come out, or of these
    only each set's ``nearest``.
    """
    groups = connected_components(links)
    members = pairs.toDF("lead", "set_id").union(pairs.select("a", "a").distinct()).join(groups.toDF("set_id", "c"), "set_id", "left") \
        .select("lead", "set_id", F.coalesce("c", "set_id").alias("c"))
    divided = members.groupBy("lead").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.count(F.lit(1)).alias("n")) \
        .where("low <> high and n > 2").select("lead", F.ceil(F.col("n") / CROWDED).cast("int").alias("parts"))
    members = stored(members.where("lead <> set_id").join(divided, "lead"), "followers")
    one = described.join(members.select("set_id").distinct(), "set_id") \
        .groupBy("set_id").agg(F.min(F.struct("n_shingles", "parity")).alias("s")).select("set_id", "s.*")
    # Many followers of one lead are divided: each is held by one part and asks in the later ones.
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    rows = members.withColumn("part", F.explode(F.sequence(own, F.col("parts") - 1))).withColumn("asks", F.col("part") > own)
    rows = rows.join(one, "set_id").select("lead", "part", "asks", "set_id", "c", "n_shingles", "parity")
    found = stored(rows.repartition("lead", "part").sortWithinPartitions("lead", "part", "asks")
                   .mapInArrow(_compare_followers(percent, nearest), "a long, b long").distinct(), "more-pairs")
    discard(members)
    return found


def _folded(parity: list[bytes], size: int) -> np.ndarray:
    """Parity bits of several sets, brought to ``size`` bytes each."""
    rows = np.frombuffer(b"".join(parity), np.uint8).reshape(len(parity), -1)
    while rows.shape[1] > size:
        half = rows.shape[1] // 2
        rows = rows[:, :half] ^ rows[:, half:]
    return rows


def _compare_followers(percent: int, nearest: bool):
    def close(new: dict, old: dict, same: bool):
        """Index pairs whose bits differ in no more places than similar sets may."""
        for n, (at, sizes, groups, bits) in new.items():
            for m, (other, other_sizes, other_groups, other_bits) in old.items():
                if same and m < n:
                    continue
                width = min(n, m)
                x, y = _folded(bits, width), _folded(other_bits, width)
                for i, row in enumerate(x):
                    from_ = i + 1 if same and n == m else 0
                    differ = np.bitwise_count(y[from_:] ^ row).sum(1, dtype=np.int64)
                    differ = np.maximum(differ, np.abs(sizes[i] - other_sizes[from_:]))
                    fits = differ <= (sizes[i] + other_sizes[from_:]) * (100 - percent) // (100 + percent)
                    near = np.flatnonzero(fits & (other_groups[from_:] != groups[i]))
                    if nearest and len(near):
                        near = near[[np.argmin(differ[near])]]
                    for j in near + from_:
                        yield min(at[i], other[j]), max(at[i], other[j])

    def by_width(rows: pa.RecordBatch) -> dict:
        parity, out = rows["parity"].to_pylist(), {}
        width = np.array([len(x) for x in parity])
        ids, groups, sizes = (rows[c].to_numpy() for c in ("set_id", "c", "n_shingles"))
        for n in np.unique(width).tolist():
            at = np.flatnonzero(width == n)
            out[n] = ids[at], sizes[at], groups[at], [parity[i] for i in at.tolist()]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            lead, part, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("lead", "part", "asks"))
            cuts = (np.flatnonzero((np.diff(lead) != 0) | (np.diff(part) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1).tolist()
            found = []
            for low, high in zip([0, *cuts], [*cuts, len(lead)]):
                if low == high:
                    continue
                if (lead[low], part[low]) != key:
                    key, held = (lead[low], part[low]), []
                rows = by_width(batch.slice(low, high - low))
                for earlier in held:
                    found += close(rows, earlier, False)
                if not asks[low]:
                    found += close(rows, rows, True)
                    held.append(rows)
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, text_hash and n_shingles of every row, and ``c``: the set that stands for its component.

    ``c`` is NULL for rows that link with nothing by definition: without doc_id or without words.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    described = stored(docs.mapInArrow(_describe(size), "doc_id long, text_hash long, n_shingles long, set_id long, parity binary"), "shingle-sets")
    counts = slot_counts(docs, lambda words: (shingle_sets(words, size)[0] & np.uint64(SLOTS - 1)).astype(np.int64), SLOTS)
    levels = spark.sparkContext.broadcast(frequency_levels(counts))
    linked = described.where("doc_id is not null and n_shingles > 0")

    keys = docs.where("doc_id is not null").select("text").mapInArrow(_write_keys(size, percent, levels), "key long, part long, set_id long")
    shared = stored(keys.repartition("key", "part").sortWithinPartitions("key", "part", "set_id")
                    .mapInArrow(_with_first, "key long, spread boolean, a long, b long"), "shared-keys")
    # A key spread over several parts has a first set in each; the least of them leads all.
    spread = shared.where("spread")
    leads = spread.groupBy("key").agg(F.min("a").alias("lead"))
    pairs = shared.where("not spread").select("a", "b").union(spread.join(leads, "key").select("lead", "b"))
    pairs = stored(pairs.where("a <> b").distinct(), "pairs")
    discard(shared)
    judged = [_close(pairs, linked, percent)]
    links = _similar(judged[0], linked, docs, size, percent)
    # A link to the nearest one joins most of a family; only what is still apart needs all pairs.
    for nearest in (True, False):
        more = _among_followers(pairs, links, linked, percent, nearest)
        for known in judged:
            more = more.join(known, ["a", "b"], "left_anti")
        judged.append(stored(more, "new-pairs"))
        links = links.union(_similar(judged[-1], linked, docs, size, percent))
    discard(pairs, *judged)

    groups = connected_components(links)
    rows = described.drop("parity").join(groups.toDF("set_id", "c"), "set_id", "left").withColumn(
        "c", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.coalesce("c", "set_id")))
    rows = stored(rows.select("doc_id", "text_hash", "n_shingles", "c"), "documents-components")
    discard(described)
    return rows


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Set size and component of every row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents are linked when their sets of ``size``-word shingles, A-Z in lower case, have a
    Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is the smallest doc_id
    reachable by links. Texts without words link with nothing. Rows with a NULL doc_id keep a NULL
    component and link with nothing; repeated rows stay. An empty table gives an empty result.
    """
    rows = _grouped(docs, size, percent)
    least = rows.where("c is not null").groupBy("c").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "c", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` less all but one of each group of near duplicates.

    A text of the smallest doc_id of a group stays. Different texts that share a doc_id are judged
    apart; of exactly repeated ones one row stays. Rows with a NULL doc_id stay all.
    """
    rows = _grouped(docs, size, percent).where("doc_id is not null")
    first = rows.where("c is not null").groupBy("c").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*") \
        .union(rows.where("c is null").select("doc_id", "text_hash")).toDF("_id", "_hash")
    whole = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64(F.col("text").cast("string")).alias("_hash"))
    kept = whole.join(first, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("_row.*")
    return kept.unionByName(docs.where("doc_id is null"))
