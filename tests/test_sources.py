"""Fetching pages through the data source and the window fetcher, from recorded pages.

Every page here is made up for the test and served from files, so no network is used.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from panelspark.sources import api

AS_OF = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)


def _record(i: int, reorder: bool = False) -> dict:
    rec = {"period": f"2020-{(i % 12) + 1:02d}", "location": "TX", "stateDescription": "Texas",
           "sectorid": "99", "sectorDescription": "all", "fueltypeid": "NG",
           "fuelTypeDescription": "gas", "generation": f"{i}.5", "generation-units": "GWh"}
    return dict(reversed(list(rec.items()))) if reorder else rec


def _write(folder, offset: int, records: list[dict], total: str | None = None) -> None:
    response = {"data": records}
    if total is not None:
        response["total"] = total
    (folder / f"{offset}.json").write_text(json.dumps({"response": response}))


def _fetch(spark, folder, tmp_path, wave=2):
    options = {"url": "https://example.invalid/data", "feed": "eia_generation",
               "measure": "generation", "page_size": "2", "recorded": str(folder),
               "transport": "tests.recorded:RecordedTransport", "request_id": "7"}
    return api.fetch_paged_feed(spark, options, str(tmp_path / "landed"), wave=wave)


def test_fetch_goes_on_until_a_page_ends_it_and_fails_on_an_error(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    for page in range(12):
        _write(folder, page * 2, [_record(2 * page), _record(2 * page + 1)])
    with pytest.raises(ConnectionError, match="offset 24"):
        _fetch(spark, folder, tmp_path / "cut", wave=5)
    _write(folder, 24, [_record(24)])
    fetched = _fetch(spark, folder, tmp_path, wave=13)
    assert fetched.count() == 13 and fetched.select("page_id").distinct().count() == 13


def _records(spark, folder):
    api.register(spark)
    options = {"url": "https://example.invalid/data", "measure": "price", "page_size": "10", "start": "2020-01",
               "transport": "tests.recorded:ListedRecords", "recorded": str(folder)}
    return spark.read.format("feed_records").schema("stateid string, period string, price string, sectorid string").options(**options).load()


def test_filters_become_request_facets(spark, tmp_path):
    records = [{"period": f"{year}-{month:02d}", "stateid": state, "sectorid": sector, "price": year + month}
               for year in (2021, 2022) for month in range(1, 13) for state in ("TX", "CA", "WA") for sector in ("RES", "ALL")]
    (tmp_path / "records.json").write_text(json.dumps(records))
    table = _records(spark, tmp_path)
    assert table.count() == len(records) == 144
    (tmp_path / "requests").unlink()
    kept = table.where("sectorid = 'RES' and stateid in ('TX', 'CA') and period >= '2021-06' and period <= '2022-03' and price > 2030")
    rows = kept.collect()
    assert len(rows) == sum(r["sectorid"] == "RES" and r["stateid"] != "WA" and "2021-06" <= r["period"] <= "2022-03" and r["price"] > 2030 for r in records)
    asked = [[tuple(p) for p in json.loads(line)] for line in (tmp_path / "requests").read_text().splitlines()]
    wanted = {("facets[sectorid][]", "RES"), ("facets[stateid][]", "TX"), ("facets[stateid][]", "CA"), ("start", "2021-06"), ("end", "2022-03")}
    assert asked and all(wanted <= set(params) for params in asked)
    assert {dict(params)["offset"] for params in asked} == {"0", "10"}  # 20 records are left to send
    assert table.where("stateid = 'TX' and stateid = 'CA'").count() == 0


def test_a_failed_page_fails_the_query(spark, tmp_path):
    (tmp_path / "records.json").write_text(json.dumps([{"period": "2024-13", "stateid": "TX"}]))
    with pytest.raises(Exception, match="failed with status 500"):
        _records(spark, tmp_path).collect()


def _page(page_id, request_id, offset, n, total=None, status=200, feed="eia_generation", size=2):
    """A made-up archived page of ``n`` records."""
    response = {"data": [_record(page_id * 10 + i) for i in range(n)]} | ({} if total is None else {"total": str(total)})
    body = json.dumps({"response": response}) if status == 200 else None
    return (page_id, feed, request_id, None, None, None, offset, size, status, AS_OF, body, None if status == 200 else "HTTP")
