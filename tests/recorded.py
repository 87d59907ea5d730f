"""Stand-ins for the web APIs: recorded pages, and a list of records that answers like the paged API."""

from __future__ import annotations

import json
import os


def page_key(params: list[tuple[str, str]]) -> str:
    """File name of a recorded page: its station (if any) and offset."""
    p = dict(params)
    parts = [p.get("stationid", ""), p.get("startdate", ""), p.get("offset", "0")]
    return "_".join(x.replace(":", "-") for x in parts if x != "")


class RecordedTransport:
    """Serves the folder in option ``recorded``: ``<key>.json`` bodies, ``<key>.status`` for failures."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["recorded"]

    def get(self, url: str, params: list[tuple[str, str]]) -> tuple[int, str | None, str | None]:
        key = page_key(params)
        status_file = os.path.join(self.folder, f"{key}.status")
        if os.path.exists(status_file):
            with open(status_file) as f:
                code = int(f.read().strip())
            return code, None, f"HTTP {code}"
        body_file = os.path.join(self.folder, f"{key}.json")
        if not os.path.exists(body_file):
            return 404, None, "HTTP 404"
        with open(body_file) as f:
            return 200, f.read(), None


class ListedRecords:
    """Filters, pages and counts the records in ``records.json`` of a folder, and notes what was asked."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["recorded"]

    def get(self, url: str, params: list[tuple[str, str]]) -> tuple[int, str | None, str | None]:
        with open(os.path.join(self.folder, "requests"), "a") as f:
            f.write(json.dumps(params) + "\n")
        with open(os.path.join(self.folder, "records.json")) as f:
            records = json.load(f)
        asked = {}
        for name, value in params:
            asked.setdefault(name, []).append(value)
        for name, values in asked.items():
            if name.startswith("facets["):
                records = [r for r in records if r.get(name[7:-3]) in values]
        records = [r for r in records if asked["start"][0] <= r["period"] <= asked.get("end", ["9999"])[0]]
        if any(r["period"] == "2024-13" for r in records):  # a record that the made-up API fails on
            return 500, None, "HTTP 500"
        offset, length = int(asked["offset"][0]), int(asked["length"][0])
        return 200, json.dumps({"response": {"total": str(len(records)), "data": records[offset:offset + length]}}), None
