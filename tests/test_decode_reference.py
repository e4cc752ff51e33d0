"""Decoded flights equal an independent decoding with Python's json module."""

import datetime as dt
import json
import math
from collections import Counter

import pytest

from contrail.schemas import FLIGHT_FIELDS, FLIGHT_TEXT_FIELDS
from contrail.sources.files import read_messages, table_path
from contrail.streaming import decode, flows


def python_decode(value):
    if value is None:
        return []
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return []
    items = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else []
    rows = []
    for item in items:
        item = item if isinstance(item, dict) else {}
        row = []
        for f in FLIGHT_FIELDS:
            v = item.get(f)
            if f in FLIGHT_TEXT_FIELDS:
                row.append(v if isinstance(v, str) else None)
            elif isinstance(v, (int, float)) and not isinstance(v, bool) and not math.isnan(v):
                row.append(float(v))
            else:
                row.append(None)
        rows.append(tuple(row))
    return rows


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_decoding_matches_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    msgs = read_messages(spark, table_path(data, "flight_messages"))
    expected = Counter()
    for r in msgs.select("value").collect():
        expected.update(python_decode(r["value"]))
    got = Counter(tuple(r) for r in decode.decoded_flights(msgs).select(*FLIGHT_FIELDS).collect())
    assert got == expected


def test_late_flights_match_python(spark, odd_dir):
    msgs = read_messages(spark, table_path(odd_dir, "flight_messages"))
    expected = Counter()
    for r in msgs.collect():
        ts = r["timestamp"]
        day = ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()
        for f in python_decode(r["value"]):
            rec = dict(zip(FLIGHT_FIELDS, f))
            try:
                fl = dt.date.fromisoformat(rec["FL_DATE"]) if rec["FL_DATE"] and len(rec["FL_DATE"]) == 10 else None
            except ValueError:
                fl = None
            if fl is not None and (day - fl).days > 2:
                expected[(r["partition"], r["offset"], fl, rec["AIRLINE_CODE"], rec["FL_NUMBER"], rec["ORIGIN"],
                          (day - fl).days)] += 1
    got = Counter(tuple(r) for r in flows.late_flights(msgs).collect())
    assert got == expected
