"""Periodic runs: stretches of words that repeat the same few words over and over.

A run is a stretch in which words ``period`` apart are equal, as long as it can be, with the smallest
such period. Runs are found by internal pattern matching, for about a megabyte of texts at a time:

1. Words outside any repeated short window can't lie in a run and are left out; the rest is sorted
   into a suffix array. Doubling gives every block of 2**k words a rank, equal for equal blocks.
2. A run of period p holds an aligned block of 2**k words, about half as long as p or less, that
   returns p words later. So each aligned block asks where it next occurs in the two windows that such
   periods reach: a range successor query on a wavelet tree over the suffix array.
3. In a window as long as the block, occurrences form an arithmetic progression, so its first and
   last member give them all. Each is a candidate period, extended both ways by comparing ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.words import Words, mix, texts

RESULT = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


class BlockRanks:
    """Ranks of all blocks of 2**k symbols, for each k, and the suffix array they lead to.

    The last symbol must occur nowhere else. A rank is the number of smaller blocks, so a block's
    occurrences fill the suffix array from its rank on.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels, keys, n = [], symbols, len(symbols)
        while True:
            self.order = np.argsort(keys, kind="stable")
            ordered = keys[self.order]
            new = np.ones(n, bool)
            new[1:] = ordered[1:] != ordered[:-1]
            ranks = np.empty(n, np.int64)
            ranks[self.order] = np.flatnonzero(new)[np.cumsum(new) - 1]
            self.levels.append(ranks)
            if new.all():
                return
            width = 1 << (len(self.levels) - 1)
            follower = np.zeros(n, np.int64)
            follower[:n - width] = ranks[width:] + 1
            keys = ranks * (n + 1) + follower

    def extend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from a and from b on are equal (a < b)."""
        reach = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            reach += (self.levels[k][a + reach] == self.levels[k][b + reach]).astype(np.int64) << k
        return reach

    def extend_back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before a and before b are equal (a < b)."""
        reach = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            at = a - reach - (1 << k)
            inside, at = at >= 0, np.maximum(at, 0)
            same = inside & (self.levels[k][at] == self.levels[k][at + b - a])
            reach += same.astype(np.int64) << k
        return reach


class WaveletTree:
    """Order statistics of any range of ``values``, which are below len(values)."""

    def __init__(self, values: np.ndarray):
        self.zeros = []  # for each bit from the top, how many of the first i values lack it
        self.bits = len(values).bit_length()
        for bit in reversed(range(self.bits)):
            has = (values >> bit) & 1 == 1
            count = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~has, out=count[1:])
            self.zeros.append(count)
            values = np.concatenate([values[~has], values[has]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of values[low:high] are below the limit."""
        limit, total = np.minimum(limit, len(self.zeros[0]) - 1), np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            up, a, b = (limit >> bit) & 1 == 1, zeros[low], zeros[high]
            total += np.where(up, b - a, 0)
            low, high = np.where(up, low - a + zeros[-1], a), np.where(up, high - b + zeros[-1], b)
        return total

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The n-th smallest (from 0) of values[low:high]; after ``below``, the successor of its limit."""
        out = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[low], zeros[high]
            up = n >= b - a
            n = np.where(up, n - (b - a), n)
            out |= up.astype(np.int64) << bit
            low, high = np.where(up, low - a + zeros[-1], a), np.where(up, high - b + zeros[-1], b)
        return out


def _candidates(ranks: BlockRanks, tree: WaveletTree, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of aligned blocks of 2**k symbols, and of their returns 2**(k+1)-1 to 2**(k+2)-2 later."""
    width, level = 1 << k, ranks.levels[min(k, len(ranks.levels) - 1)]
    at = np.arange(0, len(level), width)
    times = np.bincount(level, minlength=len(level))
    at = at[times[level[at]] > 1]
    low = level[at]
    high = low + times[low]
    ends = [tree.below(low, high, at + 2 * width - 1 + step * width) for step in range(3)]
    places, returns = [], []
    for before, upto in zip(ends, ends[1:]):
        some = np.flatnonzero(upto > before)
        first = tree.nth(low[some], high[some], before[some])
        last = tree.nth(low[some], high[some], upto[some] - 1)
        count = (upto - before)[some]
        gap = (last - first) // np.maximum(count - 1, 1)
        # Three or more returns: the block has period ``gap``. If that carries on from the block to the
        # last return, they all lie in one run of this period, which a shorter block reports.
        many = np.flatnonzero(count > 2)
        start = at[some][many]
        through = start + gap[many] + ranks.extend(start, start + gap[many]) >= last[many] + width
        count[many[through]] = 0
        which = np.repeat(np.arange(len(some)), count)
        step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        places.append(at[some][which])
        returns.append(first[which] + step * gap[which])
    return np.concatenate(places), np.concatenate(returns)


def maximal_runs(symbols: np.ndarray, least: int, longest: int) -> np.ndarray:
    """Start, length and period of every run of at least ``least`` symbols, ordered by start and period.

    The last symbol must be unique, and no run longer than ``longest``.
    """
    ranks = BlockRanks(symbols)
    tree = WaveletTree(ranks.order)
    found, k = [np.empty((0, 3), np.int64)], 0
    while (2 << k) - 1 <= longest // 2:
        a, b = _candidates(ranks, tree, k)
        start = a - ranks.extend_back(a, b)
        length, period = b + ranks.extend(a, b) - start, b - a
        good = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start[good], length[good], period[good]], 1))
        k += 1
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # A multiple of a run's period gives the same stretch: the smallest period stays.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating(words: Words, hashes: np.ndarray, least: int) -> np.ndarray:
    """Words in a window of half of ``least`` words that its text holds twice: all that can lie in a run."""
    size = (least + 1) // 2
    starts, windows = words.windows(hashes, size)
    text = np.searchsorted(words.first, starts, "right") - 1
    keys = mix(windows ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, starts[again], 1)
    np.add.at(cover, starts[again] + size, -1)
    return np.flatnonzero(np.cumsum(cover[:-1]) > 0)


def word_runs(words: Words, least: int = 12) -> np.ndarray:
    """First word, length and period of every run within one of the texts, in order."""
    hashes = words.hashes()
    kept = _repeating(words, hashes, least)
    if not len(kept):
        return np.empty((0, 3), np.int64)
    text = np.searchsorted(words.first, kept, "right") - 1
    cut = np.flatnonzero((np.diff(kept) > 1) | (np.diff(text) > 0)) + 1  # a new stretch begins
    stretch = np.zeros(len(kept), np.int64)
    stretch[cut] = 1
    stretch = np.cumsum(stretch)
    at = np.arange(len(kept)) + stretch  # one place is left free after each stretch
    symbols = np.zeros(at[-1] + 2, np.int64)
    symbols[at] = np.unique(hashes[kept], return_inverse=True)[1]
    free = np.append(at[cut] - 1, len(symbols) - 1)
    symbols[free] = len(kept) + np.arange(len(free))
    runs = maximal_runs(symbols, least, int(np.diff(np.append(-1, free)).max()) - 1)
    back = np.zeros(len(symbols), np.int64)
    back[at] = kept
    runs[:, 0] = back[runs[:, 0]]
    return runs


def _collapse(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words, joined by one space, without those that continue a run after its first period."""
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    stays = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    text = np.searchsorted(words.first, stays, "right") - 1
    more = np.zeros(len(stays), bool)
    more[:-1] = text[1:] == text[:-1]
    # The character after a word is white space if its text goes on; it is kept as one space.
    edge = np.zeros(len(words.data) + 2, np.int8)
    edge[words.starts[stays]] += 1
    np.subtract.at(edge, words.ends[stays] + more, 1)
    inside = np.cumsum(edge[:-2], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.ends[stays][more]] = 32
    size = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=size[1:])
    return pa.Array.from_buffers(pa.large_string(), len(words.counts),
                                 [None, pa.py_buffer(size[words.offsets]), pa.py_buffer(data[inside])])


def _describe(least: int):
    def run(column: pa.Array) -> pa.Array:
        counts, runs, collapsed = [np.zeros(1, np.int64)], [np.empty((0, 3), np.int64)], [pa.array([], pa.large_string())]
        for _, _, words in texts(column):
            found = word_runs(words, least)
            text = np.searchsorted(words.first, found[:, 0], "right") - 1
            counts.append(np.bincount(text, minlength=len(words.counts)))
            collapsed.append(_collapse(words, found))
            found[:, 0] -= words.first[text]
            runs.append(found)
        rows = np.concatenate(runs)
        structs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), structs)
        return pa.StructArray.from_arrays([lists, pa.concat_arrays(collapsed).cast(pa.string())], ["runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """For each row of ``docs`` (as the struct ``row``): its runs, and its words with runs collapsed.

    ``runs`` lists start (number of the first word, from 0), length and period, in words, of every
    periodic run of at least ``least`` words and two periods, by start, then period. ``collapsed`` has
    the words of ``text`` joined by one space, keeping one period of each run. A NULL or blank text has
    no runs and collapses to an empty one. Rows are judged one by one, so repeated rows give equal
    results; other columns are only passed on. An empty table gives an empty result.
    """
    # Called non-deterministic so that a filter on the result doesn't search every text once more.
    search = F.arrow_udf(_describe(least), RESULT).asNondeterministic()
    return docs.select(F.struct("*").alias("row"), search(F.col("text").cast("string")).alias("_found")).select("row", "_found.*")


def run_report(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per document: how many periodic runs it has, its longest one, and digests of all runs and of
    the collapsed text.

    Of runs of equal length the one that starts first counts, then the one of smaller period. A
    document without runs has NULL there, and the digest of an empty list.
    """
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = periodic_runs(docs, least).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    best = [F.col("best").getField(name) for name in ("length", "col2", "col3")]
    length, start, period = best[0], -best[1], -best[2]
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
