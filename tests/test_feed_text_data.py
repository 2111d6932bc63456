"""The line parser against a plain Python reading of every real drop line."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from marketframe.plans import catalog
from tests.conftest import data_root

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
HEADER = "ticker,open,close,adj_close,low,high,volume,date"
SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip(s: str) -> str:
    return s.strip(SPACE)


def split(s: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in s:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [strip(f) for f in fields]


def number(s: str):
    if not NUMBER.fullmatch(s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 13 else None


def volume(s: str):
    return int(s) if re.fullmatch("[+-]?[0-9]+", s) and -(2**63) <= int(s) < 2**63 else None


def date(s: str):
    if not DATE.fullmatch(s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def unquote(s: str):
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1].replace('""', '"')
    return s or None


def classify(line: str):
    norm = line[1:] if line.startswith("﻿") else line
    norm = norm[:-1] if norm.endswith("\r") else norm
    norm = strip(norm)
    f = split(norm)
    if len(f) == 8:
        vals = (f[0], number(f[1]), number(f[2]), number(f[3]), number(f[4]), number(f[5]), volume(f[6]), date(f[7]))
        if f[0] and all(v is not None for i, v in enumerate(vals) if i != 3):
            return "price", vals
    if len(f) == 5 and unquote(f[0]) is not None:
        return "company", tuple(unquote(x) for x in f)
    if norm == "":
        reason = "blank"
    elif norm == HEADER:
        reason = "header"
    elif len(f) not in (5, 8):
        reason = "field_count"
    else:
        reason = "bad_value"
    return "reject", reason


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_parser_matches_plain_reading_of_every_line(spark, scale):
    sf001 = os.path.join(data_root(), scale)
    table = pq.read_table(os.path.join(sf001, "feed_lines.parquet")).to_pylist()
    want = {"price": [], "company": [], "reject": []}
    for r in table:
        kind, v = classify(r["line"])
        key = (r["file_name"], r["line_no"])
        want[kind].append(key + (v if kind != "reject" else (v, r["line"])))
    got_price = [tuple(x) for x in catalog.split_feed_price_rows(spark, sf001).collect()]
    got_company = [tuple(x) for x in catalog.split_feed_company_rows(spark, sf001).collect()]
    got_reject = [tuple(x) for x in catalog.feed_line_quarantine(spark, sf001).collect()]
    assert sorted(got_price) == sorted(want["price"])
    assert sorted(got_company, key=str) == sorted(want["company"], key=str)
    assert sorted(got_reject) == sorted(want["reject"])
