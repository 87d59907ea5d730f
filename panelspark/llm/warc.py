"""WARC archives: writing pages as records, and reading records back from any byte range.

A reader that starts inside a file can't trust the first ``WARC/1.1`` it sees: a page may contain
it. So every place where one stands is a candidate that names its successor, the offset after its
own content. Only candidates on the chain from the start of the file are records. Chains of plain
neighbours are shortened to one link first, then pointers are doubled until nothing new is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.shared import stored

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
LEAST_REVISIT = 100
STRIDE = 1 << 20  # bytes of a file within which pieces are matched to records


def write_archive(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files, one record for each row.

    Of equal payloads of at least 100 bytes, the one with the smallest page_id is a response and the
    others revisit it. A NULL html is an empty payload; other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"),
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    first = pages.select("page_id", F.sha2(payload, 256).alias("digest")).where(F.octet_length(payload) >= LEAST_REVISIT) \
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Repeated payloads are few; once stored, their size is known and pages needn't be moved to them.
    rows = rows.join(stored(first, "warc-first"), "digest", "left")
    again = F.coalesce((F.col("size") >= LEAST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
        F.when(again, F.concat(F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                     "\r\nWARC-Refers-To: <urn:page:"), F.col("first"))).otherwise(""),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END), block,
        F.lit("\r\n\r"))  # the text writer ends each value with \n
    rows.select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}: *([^\r]*)", 1)
    return F.when(found != "", found)


def _contents(block: Column) -> dict[str, Column]:
    """Size and digest of the payload in a record's block, and the size its HTTP header states."""
    text = block.cast("string")
    http = F.substring_index(text, END, 1)
    start = F.octet_length(http) + len(END)
    return {"stated": _field(http, "Content-Length").try_cast("long"),
            "payload_bytes": F.greatest(F.octet_length(block) - start, F.lit(0)).cast("long"),
            "payload_sha256": F.sha2(F.substring(block, start + 1, F.octet_length(block)), 256)}


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between two magics, with its file, the split it was read in, and its order there."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("n"), F.octet_length("value").cast("long").alias("size"), "value")


def _placed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the offset ``at`` of the magic before each: where the sizes before it end."""
    splits = pieces.groupBy("file", "split").agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    earlier = Window.partitionBy("file", "split").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.join(splits, ["file", "split"]).withColumn(
        "at", F.col("base") + F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(earlier), F.lit(0)) - len(MAGIC)).drop("base", "n", "size")


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place where the magic stands: file, offset, header, successor, and the content if it is
    complete before the next such place."""
    pieces = _pieces(spark, path)
    header = F.substring_index("value", END, 1)
    length = _field(header, "Content-Length").try_cast("long")
    start = F.octet_length(header) + len(END)
    whole = F.coalesce(start + length <= F.col("size"), F.lit(False))
    block = F.when(whole, F.substring(F.col("value").cast("binary"), start + 1, length.cast("int")))
    pieces = stored(pieces.select("file", "split", "n", "size", header.alias("header"), start.alias("start"), length.alias("length"),
                                  whole.alias("whole"), *[c.alias(k) for k, c in _contents(block).items()]), "warc-pieces")
    return _placed(pieces).where("at >= 0 and length is not null").withColumn(
        "next", F.col("at") + len(MAGIC) + F.col("start") + F.col("length") + len(END))


def _reached(links: DataFrame) -> DataFrame:
    """Offsets (file, at) on the chain from 0, for links (file, at, next)."""
    known, count = links.where("at = 0").select("file", "at"), 0
    while True:
        known = stored(known.union(known.join(links, ["file", "at"]).select("file", F.col("next").alias("at"))).distinct(), "warc-reached")
        now = known.count()
        if now == count:
            return known
        count = now
        links = stored(links.join(links.toDF("file", "next", "after"), ["file", "next"], "left")
                       .select("file", "at", F.coalesce("after", "next").alias("next")), "warc-links")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder: file, offset, header, payload size and digest."""
    found = stored(candidates(spark, path), "warc-candidates")
    order = Window.partitionBy("file", "split").orderBy("at")
    found = found.withColumn("plain", F.coalesce(F.lead("at").over(order) == F.col("next"), F.lit(False)))
    # Runs of neighbours that follow each other are one link, unless some other link leads into them.
    led = found.where("not plain").select("file", F.col("next").alias("at"), F.lit(True).alias("led")).distinct()
    found = found.join(led, ["file", "at"], "left")
    opens = (F.col("led").isNotNull() | ~F.coalesce(F.lag("plain").over(order), F.lit(False))).cast("long")
    found = stored(found.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order)), "warc-runs")
    runs = found.groupBy("file", "split", "run").agg(F.min("at").alias("at"), F.max_by("next", "at").alias("next"))
    real = _reached(runs.select("file", "at", "next")).join(runs.drop("next"), ["file", "at"]).select("file", "split", "run")
    records = found.join(real, ["file", "split", "run"])
    fields = ["file", "at", "header", "stated", "payload_bytes", "payload_sha256"]
    broken = stored(records.where("not whole").select("file", "at", "next", "header", "start", "length"), "warc-divided")
    whole = records.where("whole").select(fields)
    if broken.isEmpty():
        return whole
    # Records whose content holds the magic were read in pieces: each gets those that begin inside it.
    pieces = _placed(_pieces(spark, path).join(broken.select("file").distinct(), "file", "left_semi"))
    pieces = pieces.select("file", F.col("at").alias("piece"), "value", F.expr(f"at div {STRIDE}").alias("stride"))
    reach = broken.select("file", "at", "next", F.explode(F.sequence(F.expr(f"at div {STRIDE}"), F.expr(f"next div {STRIDE}"))).alias("stride"))
    parts = reach.join(pieces, ["file", "stride"]).where("piece >= at and piece < next").groupBy("file", "at") \
        .agg(F.array_sort(F.collect_list(F.struct("piece", "value"))).alias("parts"))
    text = F.array_join(F.col("parts.value"), MAGIC).cast("binary")
    block = F.substring(text, F.col("start") + 1, F.col("length").cast("int"))
    again = broken.join(parts, ["file", "at"]).select("file", "at", "header", block.alias("block"))
    return whole.union(again.select("file", "at", "header", *[c.alias(k) for k, c in _contents(F.col("block")).items()]))


def page_records(records: DataFrame) -> DataFrame:
    """Page, payload and kind of each record that ``write_archive`` wrote."""
    page = lambda name: F.regexp_extract(_field(F.col("header"), name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    kind = _field(F.col("header"), "WARC-Type")
    revisit = kind == "revisit"
    return records.select(
        page("WARC-Record-ID").alias("page_id"), F.when(revisit, F.col("stated")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(_field(F.col("header"), "WARC-Payload-Digest"), ":", -1)).otherwise(F.col("payload_sha256")).alias("payload_digest"),
        kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
