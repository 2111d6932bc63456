"""Column expressions shared by the reports.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.schemas import PERCENT

# Month labels of the readable pair report, January first (Italian abbreviations).
MONTH_LABELS = ["GEN", "FEB", "MAR", "APR", "MAG", "GIU", "LUG", "AGO", "SETT", "OTT", "NOV", "DIC"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(first: Column | str, last: Column | str, precision: int = 18) -> Column:
    """Percentage change ``(last - first) / first * 100``, rounded half up to 5 places.

    Null when ``first`` is 0 or either side is null. Inputs are taken as
    ``decimal(precision, 5)``; Spark keeps ``33 - precision`` decimals of the
    quotient (15 for prices, 11 for the wider sector quotes) before the final
    rounding, so rounding twice cannot change the fifth place in practice.
    """
    t = f"decimal({precision},5)"
    first, last = _col(first).cast(t), _col(last).cast(t)
    return F.round(F.try_divide((last - first) * F.lit(100), first), 5).cast(PERCENT)


def round_places(x: Column | str, n: int) -> Column:
    """Round half up to ``n`` places (decimal inputs stay decimal)."""
    return F.round(_col(x), n)


def daily_direction(open_: Column | str, close: Column | str) -> Column:
    """1 for a rising day, 0 for a flat one, -1 for a falling one (close against the same day's open)."""
    open_, close = _col(open_), _col(close)
    return F.when(close > open_, 1).when(close == open_, 0).when(close < open_, -1).cast("int")


def within_threshold(a: Column | str, b: Column | str, t) -> Column:
    """True when the absolute gap between ``a`` and ``b`` is at most ``t``."""
    return F.abs(_col(a) - _col(b)) <= F.lit(t)


def up_run_length(direction: Column | str, length: Column | str) -> Column:
    """A run's length when it is a rising run, else 0."""
    return F.when(_col(direction) == 1, _col(length)).otherwise(F.lit(0))


def date_parts(d: Column | str) -> tuple[Column, Column]:
    """Calendar year and month of a date."""
    d = _col(d)
    return F.year(d), F.month(d)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier))


def nulls_for(text: Column | str, values: Sequence[str]) -> Column:
    """The text, or null where it reads exactly like one of ``values``."""
    return F.when(~_col(text).isin(*values), _col(text))


def strip_commas(name: Column | str) -> Column:
    """Remove every comma from a string."""
    return F.translate(_col(name), ",", "")


def pair_label(a: Column | str, b: Column | str) -> Column:
    """The label ``(A,B):`` of an ordered company pair."""
    return F.concat(F.lit("("), _col(a), F.lit(","), _col(b), F.lit("):"))


def all_not_null(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is null."""
    return ~all_not_null(columns)


def short_decimal_text(x: Column | str, places: int = 2) -> Column:
    """Round half up to ``places`` and print without trailing zeros but with one decimal.

    2.00 prints as ``2.0``, 1.50 as ``1.5``, -0.25 as ``-0.25``; a negative
    value that rounds to zero prints as ``-0.0``.
    """
    x = _col(x)
    rounded = F.round(x, places).cast(f"decimal(38,{places})")
    text = F.abs(rounded).cast("string")
    trimmed = F.regexp_replace(text, "0+$", "")
    trimmed = F.regexp_replace(trimmed, r"\.$", ".0")
    return F.when(x < 0, F.concat(F.lit("-"), trimmed)).otherwise(trimmed)


def format_pair_line(
    a: Column | str,
    b: Column | str,
    changes_a: Column | str,
    changes_b: Column | str,
    labels: Sequence[str] = MONTH_LABELS,
) -> Column:
    """``{A,B}: GEN,1.5%, 2.25%; FEB,...`` over the months both 12-slot vectors fill.

    Months with a null slot are skipped; the line keeps its final ``; ``.
    """
    label_array = F.array(*[F.lit(s) for s in labels])
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(len(labels) - 1)),
        lambda i: F.when(
            F.get(_col(changes_a), i).isNotNull() & F.get(_col(changes_b), i).isNotNull(),
            F.concat(
                F.get(label_array, i),
                F.lit(","),
                short_decimal_text(F.get(_col(changes_a), i)),
                F.lit("%, "),
                short_decimal_text(F.get(_col(changes_b), i)),
                F.lit("%; "),
            ),
        ),
    )
    return F.concat(F.lit("{"), _col(a), F.lit(","), _col(b), F.lit("}: "), F.array_join(parts, ""))


def plain_decimal_text(x: Column | str, places: int) -> Column:
    """Print a decimal with exactly ``places`` decimals; null prints as an empty field."""
    return F.coalesce(F.round(_col(x), places).cast(f"decimal(38,{places})").cast("string"), F.lit(""))
