"""Plain-Python reference implementations used only by tests."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import numpy as np

_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_PATTERN_PARTS = {"yyyy": r"(?P<y>\d{4})", "MM": r"(?P<m>\d{2})", "dd": r"(?P<d>\d{2})"}


def float32(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _NUMBER.match(t):
        return None
    v = float(np.float32(float(t)))
    return v if math.isfinite(v) else None


def parse_date(text, pattern):
    if text is None:
        return None
    head = text[:10]
    rx = re.escape(pattern)
    for k, v in _PATTERN_PARTS.items():
        rx = rx.replace(k, v)
    m = re.fullmatch(rx, head)
    if not m:
        return None
    try:
        return dt.date(int(m["y"]), int(m["m"]), int(m["d"]))
    except ValueError:
        return None


def manifest_events(manifest_rows, lines_by_file):
    """manifest_rows: dicts; lines_by_file: file_name -> list of (line_no, line)."""
    out = []
    seen_entries = set()
    for e in manifest_rows:
        key = tuple(sorted(e.items()))
        if key in seen_entries:
            continue
        seen_entries.add(key)
        lines = sorted(lines_by_file.get(e["file_name"], []))
        if not lines:
            continue
        records = list(csv.reader([ln for _, ln in lines], delimiter=e["delimiter"], quotechar='"', doublequote=True))
        has_header = e["header"].lower() == "true"
        if has_header:
            names, data = records[0], records[1:]
        else:
            width = max(len(r) for r in records)
            names, data = [f"_c{i}" for i in range(width)], records
        wanted = [e["id_column_name"], e["occur_date_column_name"], e["description_column_name"],
                  e["latitude_column_name"], e["longitude_column_name"]]
        idx = [names.index(w) if w in names else None for w in wanted]
        distinct = set()
        for r in data:
            vals = []
            for i in idx:
                v = r[i] if i is not None and i < len(r) else None
                vals.append(v if v != "" else None)
            distinct.add(tuple(vals))
        lo = dt.date.fromisoformat(e["from_date"])
        hi = dt.date.fromisoformat(e["to_date"])
        for rid, rdate, rdesc, rlat, rlon in distinct:
            lat, lon = float32(rlat), float32(rlon)
            d = parse_date(rdate, e["date_format"] or "yyyy-MM-dd")
            if lat is None or lon is None or d is None or not (lo <= d <= hi):
                continue
            out.append((e["file_name"], rid, d, rdesc, e["city_name"], int(e["info_type"]), lat, lon))
    return out


def haversine_m(lat1, lon1, lat2, lon2, r=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    a = min(max(a, 0.0), 1.0)
    return 2 * r * math.asin(math.sqrt(a))
