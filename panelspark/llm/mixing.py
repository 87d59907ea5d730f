"""Mixing of overlapping sources to target weights, by min-cost flow.

A document can belong to several sources. All documents with the same memberships are alike to the
mix, so only their total size goes into a small flow problem: capacity flows from each membership
pattern to its sources' quotas, and every further repetition of the same text costs more. The flow
says how often a pattern's documents are taken in full, and what share of them once more; that share
is picked by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.shared import stored

SLICES = 1 << 16  # a pattern's documents are divided by hash before any are put in order


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but space and the controls U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is shared again."""
    targets, free, left = {}, {k for k in sizes if sizes[k] > 0}, total
    targets = {k: 0.0 for k in sizes}
    while free:
        unit = left / sum(weights[k] for k in free)
        above = {k for k in free if unit * weights[k] > most * sizes[k]}
        for k in above or free:
            targets[k] = most * sizes[k] if above else unit * weights[k]
        left -= sum(targets[k] for k in above)
        free = free - above if above else set()
    return targets


def route(capacity: dict, members: dict, quotas: dict, most: int) -> dict:
    """Tokens to take from each pattern so that quotas are filled with the least repetition.

    ``capacity``: tokens by pattern; ``members``: the pattern's sources; ``quotas``: tokens by
    source. The n-th use of a pattern's text costs n, up to ``most`` uses. Augments along cheapest
    paths until no quota can be filled further.
    """
    arcs, out = [], defaultdict(list)  # arc: [to, room, cost]; its reverse is at index ^ 1

    def connect(a, b, room, cost):
        for node, other, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[node].append(len(arcs))
            arcs.append([other, r, c])

    uses = {}
    for pattern, size in capacity.items():
        uses[pattern] = len(arcs), most
        for n in range(1, most + 1):
            connect("from", ("pattern", pattern), size, n)
        for source in members[pattern]:
            connect(("pattern", pattern), ("source", source), size * most, 0)
    for source, quota in quotas.items():
        connect(("source", source), "to", quota, 0)
    while True:
        cost, via, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for i in out[node]:
                to, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, i
                    queue.append(to)
        if "to" not in via:
            break
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow
    return {p: sum(arcs[first + 2 * n + 1][1] for n in range(most)) for p, (first, most) in uses.items()}


def _keyed(docs: DataFrame, sources: Column, seed: int) -> DataFrame:
    """``docs`` with the columns _pattern and _draw, a number from the seed and the row."""
    return docs.withColumns({"_pattern": F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"}),
                             "_draw": F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)})


def plan_mix(sized: DataFrame, quotas: Callable[[dict], dict], most: int = 2) -> tuple[DataFrame, dict, dict]:
    """How often to take the documents of each membership pattern.

    ``sized`` has _pattern, _sources (array), _draw and size. ``quotas`` maps the sources' sizes to
    tokens wanted. Returns a small table (pattern, full, below): documents are taken ``full`` times,
    those with a draw under ``below`` once more; then sizes and quotas by source. Patterns and
    sources are held by the driver: there is one row for each, however many documents.
    """
    totals = sized.groupBy("_pattern").agg(F.first("_sources").alias("s"), F.sum("size").alias("n")).collect()
    capacity = {r["_pattern"]: int(r["n"]) for r in totals}
    members = {r["_pattern"]: list(r["s"]) for r in totals}
    sizes = defaultdict(int)
    for pattern, sources in members.items():
        for source in sources:
            sizes[source] += capacity[pattern]
    wanted = quotas(dict(sizes))
    taken = route(capacity, members, {k: round(v) for k, v in wanted.items()}, most)
    parts = [(p, *divmod(taken[p], capacity[p])) if capacity[p] else (p, 0, 0) for p in capacity]
    spark = sized.sparkSession
    parts = spark.createDataFrame(parts, "pattern string, full long, rest long")

    # The rest is filled slice by slice of the draw; only within one slice are documents put in order.
    width = (1 << 63) // SLICES
    cut = sized.join(F.broadcast(parts.where("rest > 0")), F.col("_pattern") == F.col("pattern")).select(
        "pattern", "rest", "_draw", "size", F.floor(F.col("_draw") / width).alias("slice"))
    slices = cut.groupBy("pattern", "rest", "slice").agg(F.sum("size").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = slices.withColumn("before", before).where("before <= rest and before + n > rest").select("pattern", "slice", "before")
    inside = cut.join(F.broadcast(last), ["pattern", "slice"])
    upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("_draw").rangeBetween(Window.unboundedPreceding, 0))
    # A document is taken if that brings the sum nearer to the rest.
    inside = inside.withColumn("fits", F.col("before") + upto - F.col("size") / 2 <= F.col("rest"))
    below = inside.groupBy("pattern").agg(
        F.coalesce(F.min(F.when(~F.col("fits"), F.col("_draw"))), F.max("_draw") + 1).alias("below"))
    plan = parts.join(below, "pattern", "left").select("pattern", "full", F.coalesce("below", F.lit(0)).alias("below"))
    return stored(plan, "mix-plan"), dict(sizes), wanted


def _copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    joined = keyed.join(F.broadcast(plan), F.col("_pattern") == F.col("pattern"), "left")
    return joined.withColumn("copies", F.coalesce(F.col("full") + (F.col("_draw") < F.col("below")).cast("long"), F.lit(0))) \
        .drop("pattern", "full", "below")


def _sized(docs: DataFrame, sources: Column, seed: int) -> DataFrame:
    keyed = _keyed(docs.select("doc_id", F.col("text").cast("string").alias("text"), sources.alias("_sources")), F.col("_sources"), seed)
    return stored(keyed.select("doc_id", "_pattern", "_sources", "_draw", word_count(F.col("text")).alias("size")), "sizes")


def by_weight(share: float = 1.5, most: int = 2, weights: tuple = (5, 2, 1)) -> Callable[[dict], dict]:
    """Quotas of ``share`` times all sizes; sources in code point order, NULL last, take ``weights`` in turn."""
    def quotas(sizes: dict) -> dict:
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        return capped_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, share * sum(sizes.values()), most)
    return quotas


def mix_report(docs: DataFrame, quotas: Callable[[dict], dict] | None = None, most: int = 2, seed: int = 7) -> DataFrame:
    """Size of every row of ``docs`` (doc_id, text, source), its source's size and target, and words taken.

    No document is taken more than ``most`` times. NULL is a source like others; a NULL text has no
    words and is never taken. Repeated rows are drawn alike. An empty table gives an empty result.
    """
    sized = _sized(docs, F.array("source"), seed)
    plan, sizes, wanted = plan_mix(sized, quotas or by_weight(most=most), most)
    sources = docs.sparkSession.createDataFrame([(s, sizes[s], float(wanted[s])) for s in sizes], "s string, source_size long, target double")
    return _copies(sized, plan).join(F.broadcast(sources), F.col("_sources")[0].eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame, quotas: Callable[[dict], dict] | None = None, most: int = 2, seed: int = 7,
          sources: Column | None = None) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken.

    ``sources`` is an array of the sources a document belongs to; by default the column source.
    """
    sources = F.array("source") if sources is None else sources
    plan, _, _ = plan_mix(_sized(docs, sources, seed), quotas or by_weight(most=most), most)
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", F.col("text").cast("string").alias("text"), sources.alias("_sources"))
    taken = _copies(_keyed(rows, F.col("_sources"), seed), plan).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
