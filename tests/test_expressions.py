"""Column helpers on edge values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marketframe.functions import date_parts, days_between, nulls_for, round_places, up_run_length, within_threshold
from tests.helpers import d


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def decimal(text: str):
    return F.lit(text).cast("decimal(10,4)")


def test_halves_round_away_from_zero(spark):
    assert [value(spark, round_places(decimal(x), 2)) for x in ("1.0050", "-1.0050", "1.0049")] == [
        Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"),
    ]


def test_a_gap_equal_to_the_threshold_is_within_it(spark):
    a, b = decimal("1.5"), decimal("-0.5")
    assert [value(spark, within_threshold(a, b, t)) for t in (2, Decimal("1.9999"))] == [True, False]
    assert value(spark, within_threshold(a, F.lit(None).cast("decimal(10,4)"), 2)) is None


def test_dates(spark):
    leap = F.lit(d("2016-02-29"))
    assert [value(spark, part) for part in date_parts(leap)] == [2016, 2]
    assert value(spark, days_between(F.lit(d("2016-03-01")), leap)) == 1


def test_only_exact_readings_become_null(spark):
    assert [value(spark, nulls_for(F.lit(x), ("NA", "-"))) for x in ("NA", " NA", "na", "-")] == [None, " NA", "na", None]


def test_only_rising_runs_have_a_length(spark):
    assert [value(spark, up_run_length(F.lit(x), F.lit(4))) for x in (1, 0, -1)] == [4, 0, 0]
