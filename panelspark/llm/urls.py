"""URL filter: listed rules first, then association rules mined from labelled URLs.

URLs are described by tokens: the ends of the host, path segments and query keys. FP-growth finds
the token combinations that labelled URLs have in common and how surely each means ``block``. A URL
matches a mined rule when it has all its tokens, found through an index from tokens to rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shared import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is NULL or has no ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest listed rule that fits, as a struct (length, rule, verdict), or NULL.

    ``rules`` maps ``host/path`` beginnings to verdicts; a rule covers its host's subdomains.
    """
    fits = []
    for rule, verdict in rules.items():
        name, _, start = rule.partition("/")
        match = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fits.append(F.when(match, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host ends like ``host:example.com``, ``path:`` segments, ``query:`` keys."""
    host, path = host_and_path(url)
    names = F.split(host, r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(names, i, F.size(names)), ".")))
    segments = F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.concat(F.lit("path:"), s))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.filter(F.split(query, "&"), lambda s: s != ""), lambda s: F.concat(F.lit("query:"), F.substring_index(s, "=", 1)))
    return F.array_sort(F.array_distinct(F.concat(ends, segments, keys)))


def mine_rules(labelled: DataFrame, least: int = 25, confidence: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Rules (items, verdict, lift) from ``labelled`` rows (url, blocked), and the items (token, item).

    Tokens of exactly the same URLs, like the segments of one long path, say the same and count as one
    item; else each of their combinations would be a rule. Combinations of items make rules if they are
    right for at least ``least`` URLs, however many others there are, and in at least ``confidence`` of
    theirs. ``lift`` is how many times as common the verdict is among them as among all URLs.
    """
    verdict = F.when(F.col("blocked"), "verdict:block").otherwise("verdict:allow")
    marked = labelled.where("blocked is not null").select(F.monotonically_increasing_id().alias("id"), verdict.alias("verdict"), "url")
    # The ids are given before a URL's tokens become rows, so that these share one.
    marked = stored(marked.select("id", "verdict", F.explode(url_tokens(F.col("url"))).alias("token")), "url-tokens")
    common = marked.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("urls")).where(F.col("n") >= least)
    items = stored(common.join(common.groupBy("n", "urls").agg(F.min("token").alias("item")), ["n", "urls"]).select("token", "item"), "url-items")
    baskets = stored(marked.join(items, "token", "left").groupBy("id", "verdict").agg(F.collect_set("item").alias("items"))
                     .select(F.array_append("items", F.col("verdict")).alias("items")), "url-baskets")
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(n, 1)), minConfidence=confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    found = model.associationRules.where(F.round(F.col("support") * n) >= least).where(verdict.startswith("verdict:") & ~F.exists("antecedent", lambda t: t.startswith("verdict:")))
    return stored(found.select(F.col("antecedent").alias("items"), F.substring_index(verdict, ":", -1).alias("verdict"), "lift"), "url-rules"), items


def mined_verdicts(urls: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """The most telling rule's verdict for each distinct set of ``tokens`` in ``urls`` that has one.

    A rule gives way to one of the other verdict that has all its items and more. Of the rest the
    one with the highest lift decides: that most URLs are allowed says little about a site.
    """
    index = rules.select(F.col("items").alias("rule"), "verdict", "lift", F.explode("items").alias("item"))
    # Most tokens are in no rule; without them far fewer different sets are left to compare with rules.
    sets = urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    sets = stored(sets.join(items.join(index.select("item").distinct(), "item"), "token").groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("used")), "url-sets")
    used = sets.select("used").distinct().select("used", F.explode("used").alias("item"))
    full = used.join(index, "item").groupBy("used", "rule", "verdict", "lift").count().where(F.col("count") == F.size("rule"))
    # Equal lift: the longer rule, then block before allow.
    fits = full.groupBy("used").agg(F.collect_list(F.struct("lift", F.size("rule").alias("size"), "verdict", "rule")).alias("fits"))
    left = F.filter("fits", lambda x: ~F.exists("fits", lambda y: (y["verdict"] != x["verdict"]) & (y["size"] > x["size"])
                                                & (F.size(F.array_except(x["rule"], y["rule"])) == 0)))
    mined = stored(fits.select("used", F.array_max(left)["verdict"].alias("mined")), "url-verdicts")
    return sets.join(mined, "used").select("tokens", "mined")


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdict on the url of every row of ``pages`` (page_id, url; other columns are ignored).

    The longest fitting rule of ``rules`` decides, else the most telling mined rule, else ``allow``.
    Without labels nothing is mined. Repeated rows get the same verdict.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), url_tokens(F.col("url")).alias("tokens"))
    rows = rows.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    mined = mined_verdicts(rows, *mine_rules(labelled))
    return rows.join(mined, "tokens", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict"))
