"""Readable pair lines and tab-separated report lines against Python formatting of the same values."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from marketframe.functions import MONTH_LABELS, short_decimal_text
from marketframe.plans import catalog
from tests.conftest import data_root


def short(x: Decimal) -> str:
    r = x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    text = format(abs(r), "f").rstrip("0")
    text = text + "0" if text.endswith(".") else text
    return ("-" if x < 0 else "") + text


def six(x) -> str:
    return "" if x is None else format(Decimal(x).quantize(Decimal("0.000001")), "f")


def test_pair_lines_follow_the_vectors(spark):
    folder = os.path.join(data_root(), "sf0.1")
    vectors = {(r["name_a"], r["name_b"]): r for r in catalog.similar_company_vectors(spark, folder).collect()}
    lines = {(r["name_a"], r["name_b"]): r["line"] for r in catalog.similar_company_lines(spark, folder).collect()}
    assert vectors and set(vectors) == set(lines)
    for key, r in vectors.items():
        parts = [
            f"{MONTH_LABELS[i]},{short(a)}%, {short(b)}%; "
            for i, (a, b) in enumerate(zip(r["changes_a"], r["changes_b"]))
            if a is not None and b is not None
        ]
        assert lines[key] == "{" + f"{key[0]},{key[1]}" + "}: " + "".join(parts)


def test_short_format_edge_values(spark):
    vals = ["2.00000", "1.50000", "-0.25000", "-0.00400", "0.00500", "-0.00500", "12.34567"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "x decimal(28,5)")
    got = [r[0] for r in df.select(short_decimal_text(F.col("x"))).collect()]
    assert got == [short(Decimal(v)) for v in vals] == ["2.0", "1.5", "-0.25", "-0.0", "0.01", "-0.01", "12.35"]


def test_report_lines_follow_the_report(spark):
    folder = os.path.join(data_root(), "sf0.01")
    report = {(r["sector"], r["year"]): r for r in catalog.sector_year_report(spark, folder).collect()}
    lines = {(r["sector"], r["year"]): r["line"] for r in catalog.sector_year_report_text(spark, folder).collect()}
    assert report and set(report) == set(lines)
    for key, r in report.items():
        fields = [
            r["sector"], str(r["year"]), six(r["change_pct"]), r["top_gainer"] or "", six(r["top_gain_pct"]),
            r["top_volume_ticker"] or "", "" if r["top_volume"] is None else str(r["top_volume"]),
        ]
        assert lines[key] == "\t".join(fields)
