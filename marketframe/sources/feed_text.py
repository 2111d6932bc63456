"""Parsing the raw mixed text drops: price lines, company lines and rejects.

A drop file holds both kinds of line in any order. A line is normalised
(leading byte-order mark, trailing carriage return and outer white space
removed) and split on commas outside double-quoted spans; fields are
trimmed. Eight fields make a price line, five a company line. Everything is
column expressions, so a drop of any size is parsed in parallel, line by line,
inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions import nulls_for
from marketframe.schemas import COMPANY_COLUMNS, PRICE

# The header line some drops start with.
PRICE_HEADER = "ticker,open,close,adj_close,low,high,volume,date"
PRICE_FIELDS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "trade_date"]
COMPANY_FIELDS = ["ticker", "exchange", "name", "sector", "industry"]

# Field values of company lines that stand for a missing value.
MISSING = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

_WS = r"[\s\x{1c}-\x{1f}]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def strip_outer(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode spaces and ASCII separators)."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def normalise_line(line: Column | str) -> Column:
    """Drop a leading byte-order mark, a trailing carriage return and outer white space."""
    c = F.col(line) if isinstance(line, str) else line
    c = F.regexp_replace(c, "^\ufeff", "")
    c = F.regexp_replace(c, "\r$", "")
    return strip_outer(c)


def split_fields(norm: Column) -> Column:
    """Split on commas outside double-quoted spans and trim each field.

    Between quotes, the pieces of a line lie outside and inside quotes in
    turn. Commas outside become line feeds, which no line can hold.
    """
    pieces = F.transform(
        F.split(norm, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece)
    )
    return F.transform(F.split(F.array_join(pieces, '"'), "\n", -1), strip_outer)


def unquote(field: Column) -> Column:
    """A quoted field loses its outer quotes and doubled quotes become one; empty becomes null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _number(field: Column) -> Column:
    return F.when(field.rlike(_NUMBER), field.try_cast(PRICE))


def _volume(field: Column) -> Column:
    """A whole number in plain digits with an optional sign; exponent and decimal forms are no volumes."""
    return F.when(field.rlike(r"^[+-]?[0-9]+$"), field.try_cast("bigint"))


def _date(field: Column) -> Column:
    return F.when(field.rlike(_DATE), F.try_to_date(field, "yyyy-M-d"))


def _once(value: Column) -> Column:
    """``value`` computed once per row: the planner copies plain expressions into their uses, but not this generator."""
    return F.explode(F.array(value))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``norm``, ``fields``, ``n_fields``, ``kind`` (price, company or reject) and ``reason``.

    Parsed values are kept in ``price`` and ``company`` structs so callers
    read them without parsing twice.
    """
    df = lines.select("*", _once(normalise_line("line")).alias("norm"))
    df = df.select("*", _once(split_fields(F.col("norm"))).alias("fields"))
    f = [F.get(F.col("fields"), i) for i in range(8)]
    price = F.struct(
        f[0].alias("ticker"),
        _number(f[1]).alias("open"),
        _number(f[2]).alias("close"),
        _number(f[3]).alias("adj_close"),
        _number(f[4]).alias("low"),
        _number(f[5]).alias("high"),
        _volume(f[6]).alias("volume"),
        _date(f[7]).alias("trade_date"),
    )
    company = F.struct(*[unquote(f[i]).alias(name) for i, name in enumerate(COMPANY_FIELDS)])
    parsed = F.struct(F.size("fields").alias("n_fields"), price.alias("price"), company.alias("company"))
    df = df.select("*", _once(parsed).alias("_parsed")).select("*", "_parsed.*").drop("_parsed")
    valid_price = (F.col("n_fields") == 8) & (F.length("price.ticker") > 0)
    for c in ("open", "close", "low", "high", "volume", "trade_date"):
        valid_price = valid_price & F.col(f"price.{c}").isNotNull()
    valid_company = (F.col("n_fields") == 5) & F.col("company.ticker").isNotNull()
    kind = F.when(valid_price, "price").when(valid_company, "company").otherwise("reject")
    reason = (
        F.when(F.col("norm") == "", "blank")
        .when(F.col("norm") == PRICE_HEADER, "header")
        .when(~F.col("n_fields").isin(5, 8), "field_count")
        .otherwise("bad_value")
    )
    return df.select("*", kind.alias("kind"), F.when(kind == "reject", reason).alias("reason"))


def price_rows(classified: DataFrame) -> DataFrame:
    """Typed bars of the valid price lines, with file name and line number."""
    return classified.where(F.col("kind") == "price").select(
        "file_name", "line_no", *[F.col(f"price.{c}").alias(c) for c in PRICE_FIELDS]
    )


def company_rows(classified: DataFrame) -> DataFrame:
    """Typed listing rows of the valid company lines, with file name and line number."""
    return classified.where(F.col("kind") == "company").select(
        "file_name", "line_no", *[F.col(f"company.{c}").alias(c) for c in COMPANY_FIELDS]
    )


def arrival() -> Column:
    """The order in which lines count as delivered: by file name, then by line."""
    return F.struct("file_name", "line_no")


def bars_in_line_order(classified: DataFrame) -> DataFrame:
    """The valid price lines as feed records, where a later line counts as a later arrival."""
    return price_rows(classified).withColumn("received_at", arrival()).drop("file_name", "line_no")


def listings_in_line_order(classified: DataFrame) -> DataFrame:
    """The valid company lines as listing rows in the order of their lines; a ticker may read like a missing value."""
    rows = company_rows(classified)
    values = [F.col(c) if c == "ticker" else nulls_for(c, MISSING).alias(c) for c in COMPANY_COLUMNS]
    return rows.select(*values, arrival().alias("row_order"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither valid price nor valid company lines, with the reason and the raw text."""
    return classified.where(F.col("kind") == "reject").select("file_name", "line_no", "reason", "line")


def feed_file_profile(lines: DataFrame) -> DataFrame:
    """Per drop file: lines, price rows, company rows and rejects."""
    kind = F.col("kind")
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(kind == "price").alias("n_price"),
            F.count_if(kind == "company").alias("n_company"),
            F.count_if(kind == "reject").alias("n_rejected"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per drop file and price column: how many values read as each type, and the type that fits them all.

    Only lines of eight fields count, without headers. A mix of whole and
    other numbers is ``double``, any other mix ``string``; a column of missing
    values has no type.
    """
    split = lines.select("file_name", _once(normalise_line("line")).alias("norm")).where(F.col("norm") != PRICE_HEADER)
    split = split.select("file_name", _once(split_fields(F.col("norm"))).alias("fields")).where(F.size("fields") == 8)
    names = [*PRICE_FIELDS[:-1], "date"]
    values = [unquote(F.get("fields", F.lit(i))) for i in range(8)]
    cells = [
        F.struct(F.lit(name).alias("column_name"), (v if name == "ticker" else nulls_for(v, MISSING)).alias("value"))
        for name, v in zip(names, values, strict=True)
    ]
    value = F.col("cell.value")
    kind = (
        F.when(value.isNull(), "missing")
        .when(value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.rlike(_NUMBER), "double")
        .when(_date(value).isNotNull(), "date")
        .otherwise("string")
    )
    kinds = split.select("file_name", F.explode(F.array(*cells)).alias("cell")).select("file_name", "cell.column_name", kind.alias("kind"))
    counts = kinds.groupBy("file_name", "column_name").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("missing", "bigint", "double", "date", "string")]
    )
    present = F.col("n_bigint") + F.col("n_double") + F.col("n_date") + F.col("n_string")
    inferred = (
        F.when(present == 0, F.lit(None).cast("string"))
        .when(F.col("n_bigint") == present, "bigint")
        .when(F.col("n_bigint") + F.col("n_double") == present, "double")
        .when(F.col("n_date") == present, "date")
        .otherwise("string")
    )
    return counts.select(
        *("file_name", "column_name"), inferred.alias("inferred_type"), "n_missing", "n_bigint", "n_double", "n_date", "n_string"
    )
