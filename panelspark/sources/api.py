"""Fetching feed pages from the APIs as Spark reads, producing rows shaped like ``feed_pages``.

- ``paged_feed`` is a Python data source for offset-paged monthly feeds: one input partition per
  page offset, so pages are fetched in parallel by the executors rather than in a driver loop.
  The total number of pages is not known up front, so a read asks for a bounded wave of pages;
  ``fetch_paged_feed`` reads further waves only while the last page of a wave came back full.
- ``feed_records`` is the same feed as a table of records. Its size is asked for once, so all pages
  are read in parallel, and filters become part of the request: the API sends only what they keep.
- ``fetch_windows`` fetches per-station date windows (the request grid) with ``mapInArrow``:
  each task pages through its own windows, so windows over the result cap land whole.

Network access goes through a small transport object, so other sources can answer in its place; credentials are passed as options and never stored in page rows or errors.
The landed pages then go through the same landing rules as archived pages.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThanOrEqual, In,
                                    InputPartition, LessThanOrEqual)
from pyspark.sql.types import StructType

from panelspark.sources.feeds import FEED_PAGES

PAGE_COLUMNS = FEED_PAGES.fieldNames()


class HttpTransport:
    """GET a URL with query parameters; returns (status, body, error). Secrets stay out of errors."""

    def __init__(self, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.timeout = timeout
        self.headers = headers or {}

    def get(self, url: str, params: list[tuple[str, str]]) -> tuple[int, str | None, str | None]:
        request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}",
                                         headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code}"
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return 599, None, type(exc).__name__


def make_transport(options: dict[str, str]):
    """What answers the requests: the network, or the class that option ``transport`` names.

    ``module:Class`` is imported where the request is made and called with the options.
    """
    if options.get("transport"):
        module, name = options["transport"].split(":")
        return getattr(importlib.import_module(module), name)(options)
    headers = {"token": options["token"]} if options.get("token") else {}
    return HttpTransport(float(options.get("timeout", "30")), headers)


def page_id_of(feed: str, request_id: int, offset: int) -> int:
    """A page's id: the same whenever it is fetched, and different from all other pages'."""
    digest = hashlib.sha256(f"{feed}/{request_id}/{offset}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def page_request(options: dict[str, str], offset: int, length: int, facets: dict[str, list[str]]) -> list[tuple[str, str]]:
    """Query parameters for one page of a monthly feed."""
    params = [("frequency", options.get("frequency", "monthly")), ("data[0]", options["measure"]),
              ("start", options.get("start", "2020-01")), ("offset", str(offset)), ("length", str(length))]
    if options.get("end"):
        params.append(("end", options["end"]))
    # Sorting on the full record key (not the period alone) keeps offsets stable, so pages
    # neither repeat nor skip records between requests.
    for i, column in enumerate(options.get("sort", "period").split(",")):
        params += [(f"sort[{i}][column]", column.strip()), (f"sort[{i}][direction]", "asc")]
    params += [(f"facets[{column}][]", value) for column, values in facets.items() for value in values]
    if options.get("api_key"):
        params.append(("api_key", options["api_key"]))
    return params


class PageOffset(InputPartition):
    def __init__(self, index: int, offset: int):
        super().__init__(index)
        self.offset = offset


class PagedFeedReader(DataSourceReader):
    """Reads one wave of offset pages of a monthly feed, one partition per page."""

    def __init__(self, options: dict[str, str]):
        self.options = options
        self.page_size = int(options.get("page_size", "5000"))
        self.first_page = int(options.get("first_page", "0"))
        self.pages = int(options.get("pages", "8"))

    def partitions(self):
        return [PageOffset(i, (self.first_page + i) * self.page_size) for i in range(self.pages)]

    def read(self, partition: PageOffset) -> Iterator[tuple]:
        o = self.options
        params = page_request(o, partition.offset, self.page_size, json.loads(o.get("facets", "{}")))
        status, body, error = make_transport(o).get(o["url"], params)
        request_id = int(o.get("request_id", "0"))
        page_id = page_id_of(o["feed"], request_id, partition.offset)
        yield (page_id, o["feed"], request_id, None, None, None, partition.offset,
               self.page_size, status, dt.datetime.now(dt.timezone.utc), body, error)


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed")``: pages of an offset-paged monthly API as rows.

    Options: url, feed, measure, request_id, page_size (5000), pages per wave (8), first_page,
    start (2020-01), sort (comma-separated key columns, e.g. ``period,stateid,sectorid``),
    facets (JSON object of column to list of values), api_key, timeout, transport (see
    ``make_transport``).
    """

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self):
        return FEED_PAGES

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(dict(self.options))


class FeedRecordReader(DataSourceReader):
    """Reads the records that the filters of a query ask for, one partition per page."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns, self.options = schema.fieldNames(), options
        self.page_size = int(options.get("page_size", "5000"))
        self.facets: dict[str, list[str]] = json.loads(options.get("facets", "{}"))

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Turns equalities and lists into facets, and bounds of the period into the requested range.

        Spark tests every filter again on what arrives, so results don't depend on how the API matches.
        """
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column == "period" and isinstance(f, GreaterThanOrEqual):
                self.options["start"] = max(f.value, self.options.get("start", f.value))
            elif column == "period" and isinstance(f, LessThanOrEqual):
                self.options["end"] = min(f.value, self.options.get("end", f.value))
            elif column not in (None, "period", self.options["measure"]) and isinstance(f, (EqualTo, In)):
                values = [f.value] if isinstance(f, EqualTo) else [v for v in f.value if v is not None]
                self.facets[column] = [v for v in values if v in self.facets.get(column, values)]
            yield f

    def _get(self, offset: int, length: int) -> dict:
        status, body, error = make_transport(self.options).get(
            self.options["url"], page_request(self.options, offset, length, self.facets))
        if status != 200:
            raise ConnectionError(f"page at offset {offset} failed with status {status}: {error}")
        return json.loads(body)["response"]

    def partitions(self) -> list[PageOffset]:
        if [] in self.facets.values():  # filters that exclude each other; no facet would mean no filter
            return []
        total = int(self._get(0, 1)["total"])
        return [PageOffset(i, offset) for i, offset in enumerate(range(0, total, self.page_size))]

    def read(self, partition: PageOffset | None) -> Iterator[tuple]:
        if partition is not None:
            for record in self._get(partition.offset, self.page_size)["data"]:
                yield tuple(None if record.get(c) is None else str(record[c]) for c in self.columns)


class FeedRecordSource(DataSource):
    """``spark.read.format("feed_records").schema(...)``: the records of a monthly feed as text columns.

    The schema names the fields to read, all strings. Takes the options of ``paged_feed`` but those for
    waves. A page that can't be fetched fails the query, so a short result never passes for a full one.
    """

    @classmethod
    def name(cls) -> str:
        return "feed_records"

    def reader(self, schema: StructType) -> DataSourceReader:
        return FeedRecordReader(schema, dict(self.options))


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedFeedSource)
    spark.dataSource.register(FeedRecordSource)


def fetch_paged_feed(spark: SparkSession, options: dict[str, str], target: str,
                     wave: int = 8) -> DataFrame:
    """All pages of one paged request, in waves of ``wave`` pages until a page ends the request.

    A page ends it when it is short or empty, reaches the reported total, or repeats an earlier
    page. A failed page raises, so a short table never passes for a full one. Each wave is one
    parallel read, written to ``target`` as soon as it is fetched so no later action fetches it
    again; only a line for each page of the wave comes back to the driver.
    """
    register(spark)
    page_size = int(options.get("page_size", "5000"))
    body = F.from_json("body", "struct<response:struct<total:string,data:array<string>>>")["response"]
    seen = set()
    for n in count():
        path = f"{target}/wave={n}"
        spark.read.format("paged_feed").options(
            **{**options, "pages": str(wave), "first_page": str(n * wave)}).load() \
            .write.mode("overwrite").parquet(path)
        pages = spark.read.schema(FEED_PAGES).parquet(path).select(
            "page_offset", "http_status", "error", F.coalesce(F.size(body["data"]), F.lit(0)).alias("n"),
            body["total"].try_cast("bigint").alias("total"), F.xxhash64(body["data"]).alias("content"))
        for page in pages.orderBy("page_offset").collect():
            if page["http_status"] != 200:
                raise ConnectionError(f"page at offset {page['page_offset']} failed with status "
                                      f"{page['http_status']}: {page['error']}")
            reached = page["total"] is not None and page["page_offset"] + page["n"] >= page["total"]
            if page["n"] < page_size or reached or page["content"] in seen:
                return spark.read.schema(FEED_PAGES).parquet(f"{target}/wave=*")
            seen.add(page["content"])


def fetch_windows(requests: DataFrame, url: str, options: dict[str, str],
                  limit: int = 1000, pause_seconds: float = 0.2) -> DataFrame:
    """Fetch every (request_id, station, window_start, window_end) window, paging within it.

    Runs as ``mapInArrow`` over the request table: each task fetches its own windows, one page of
    ``limit`` records at a time, until a page comes back short; ``pause_seconds`` spaces the
    requests of one task, so the request rate grows with the number of tasks the caller allows
    (repartition the request table to set it). Write the result once before using it: every
    action on the returned DataFrame fetches again.
    """
    opts = dict(options)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = make_transport(opts)
        for batch in batches:
            out = {c: [] for c in PAGE_COLUMNS}
            for req in batch.to_pylist():
                offset = 1
                while True:
                    params = [("datasetid", opts.get("dataset", "GHCND")),
                              ("stationid", req["station"]),
                              ("startdate", str(req["window_start"])),
                              ("enddate", str(req["window_end"])),
                              ("units", "standard"), ("limit", str(limit)),
                              ("offset", str(offset))]
                    params += [("datatypeid", d) for d in
                               opts.get("datatypes", "TMAX,TMIN,PRCP,AWND,SNOW,TAVG").split(",")]
                    status, body, error = transport.get(url, params)
                    row = {"page_id": page_id_of("noaa_weather", req["request_id"], offset - 1),
                           "feed": "noaa_weather", "request_id": req["request_id"],
                           "station": req["station"], "window_start": req["window_start"],
                           "window_end": req["window_end"], "page_offset": offset - 1,
                           "page_size": limit, "http_status": status,
                           "fetched_at": dt.datetime.now(dt.timezone.utc), "body": body,
                           "error": error}
                    for c in PAGE_COLUMNS:
                        out[c].append(row[c])
                    if pause_seconds:
                        time.sleep(pause_seconds)
                    results = (json.loads(body).get("results") or []) if status == 200 and body \
                        else []
                    if status != 200 or len(results) < limit:
                        break
                    offset += limit
            yield pa.RecordBatch.from_pydict(out, schema=_arrow_pages_schema())

    return requests.select("request_id", "station", "window_start", "window_end") \
        .mapInArrow(fetch, FEED_PAGES)


def _arrow_pages_schema() -> pa.Schema:
    return pa.schema([("page_id", pa.int64()), ("feed", pa.string()), ("request_id", pa.int64()),
                      ("station", pa.string()), ("window_start", pa.date32()),
                      ("window_end", pa.date32()), ("page_offset", pa.int64()),
                      ("page_size", pa.int32()), ("http_status", pa.int32()),
                      ("fetched_at", pa.timestamp("us", tz="UTC")), ("body", pa.string()),
                      ("error", pa.string())])
