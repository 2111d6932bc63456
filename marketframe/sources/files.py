"""CSV and text files, catalog tables and report sinks.

Sources are registered as *external* tables over their folders, so dropping a
table never deletes the input. Writers never replace existing files: they
fail on an existing folder, and ``new_run_folder`` gives each run of a job
its own folder under the output location, with the report table pointed at
the newest. Report writers keep a requested order by range-partitioning and
sorting within partitions; only small reports are written as a single file.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas


def _strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def cast_prices(df: DataFrame) -> DataFrame:
    """Text fields to typed prices, volume and date; unparseable values become null.

    Numbers are decimals rounded half up to 5 places; dates are ``yyyy-M-d``.
    """
    out = []
    for f in schemas.PRICES.fields:
        c = F.trim(F.col(f.name))
        if f.name == "trade_date":
            out.append(F.try_to_date(c, "yyyy-M-d").alias(f.name))
        elif f.name == "ticker":
            out.append(c.alias(f.name))
        else:
            out.append(c.try_cast(f.dataType).alias(f.name))
    rest = [c for c in df.columns if c not in schemas.PRICES.fieldNames()]
    return df.select(*rest, *out)


def drop_malformed(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Skip rows where a field the query needs is null after casting."""
    return df.dropna(subset=list(required))


def read_prices_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Typed scan of an 8-column price file (read as text, then cast), with or without a header line."""
    return cast_prices(spark.read.schema(_strings(schemas.PRICES)).option("header", header).csv(path))


def read_stocks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan of a headerless 5-column company file; quoted names keep their commas."""
    return spark.read.schema(schemas.STOCKS).option("quote", '"').option("escape", '"').csv(path)


def feed_in_file_order(prices: DataFrame) -> DataFrame:
    """Rows of a price file as feed records: a later row of a ticker and day counts as a later arrival."""
    return prices.withColumn("received_at", F.timestamp_micros(F.monotonically_increasing_id()))


def listings_in_file_order(stocks: DataFrame) -> DataFrame:
    """Rows of a company file with their order there in ``row_order``."""
    return stocks.withColumn("row_order", F.monotonically_increasing_id())


def infer_types(df: DataFrame, exempt: Sequence[str] = ()) -> DataFrame:
    """Text columns as whole numbers, numbers or dates where every value reads like one, found in one pass.

    Columns without values, and ``exempt`` ones, stay text.
    """
    patterns = {
        "bigint": r"^[+-]?[0-9]{1,18}$",
        "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$",
        "date": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    }

    def fits(name: str, kind: str) -> Column:
        value = F.col(name)
        reads = F.when(value.isNotNull(), value.rlike(patterns[kind]) & value.try_cast(kind).isNotNull())
        return F.bool_and(reads).alias(f"{name} {kind}")

    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exempt]
    if not texts:
        return df
    found = df.agg(*[fits(name, kind) for name in texts for kind in patterns]).first()
    kinds = {name: next((kind for kind in patterns if found[f"{name} {kind}"]), "string") for name in texts}
    return df.withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})


def read_raw_csv(
    spark: SparkSession,
    path: str,
    na_values: Sequence[str] = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL"),
    exempt: Sequence[str] = ("ticker",),
    schema: T.StructType | None = None,
) -> DataFrame:
    """Header CSV with quoted fields, and the rows' order in the file as ``row_order``.

    Fields that read like one of ``na_values`` become null, except in
    ``exempt`` columns. Without a ``schema`` the types are inferred from the
    remaining values, which costs an extra pass.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    df = (reader.schema(_strings(schema)) if schema is not None else reader).csv(path)
    df = df.select(*[F.col(c) if c in exempt else F.when(~F.trim(c).isin(*na_values), F.col(c)).alias(c) for c in df.columns])
    if schema is not None:
        df = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        df = infer_types(df, exempt)
    return df.withColumn("row_order", F.monotonically_increasing_id())


def register_csv_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Expose a folder of CSV files as an external SQL table (its files are never deleted with the table)."""
    return spark.catalog.createTable(name, path=location, source="csv", schema=schema, **(options or {}))


def register_table(spark: SparkSession, name: str, location: str, source: str = "parquet") -> DataFrame:
    """Expose a folder of files as an external SQL table."""
    return spark.catalog.createTable(name, path=location, source=source)


@contextlib.contextmanager
def scoped_views(spark: SparkSession, **frames: DataFrame) -> Iterator[None]:
    """Name DataFrames as temporary views for SQL, and drop the names afterwards."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in frames:
            spark.catalog.dropTempView(name)


def new_run_folder(output: str) -> str:
    """A new folder for one run of a job under its output location."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def point_table(spark: SparkSession, name: str, path: str, source: str = "parquet") -> DataFrame:
    """(Re)register ``name`` as an external table over ``path``; the previous definition's files stay."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    table = spark.catalog.createTable(name, path=path, source=source)
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)  # a partitioned table shows no rows before
        table = spark.table(name)
    return table


def save_report_table(df: DataFrame, name: str, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Write a result to the new folder ``path`` in ``order_by`` order and point table ``name`` at it."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.parquet(path)
    point_table(df.sparkSession, name, path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), order_by: Sequence[Column | str] = ()) -> None:
    """Write Parquet to the new folder ``path``; optionally partitioned and ordered."""
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV files without header or index; fields with commas or quotes are quoted, quotes doubled."""
    df.write.option("header", header).option("escape", '"').csv(path)


def write_sorted_csv(df: DataFrame, path: str, order_by: Sequence[str], header: bool = False) -> None:
    """Write CSV files whose rows, read file by file in name order, follow ``order_by``.

    Range partitioning spreads the sort over all tasks; each part file holds
    one contiguous key range, sorted.
    """
    out = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    out.write.option("header", header).option("escape", '"').csv(path)


def write_text_report(df: DataFrame, path: str, order_by: Sequence[Column | str], column: str = "line", single_file: bool = True) -> None:
    """Write one text line per row, ordered; ``single_file`` funnels a small report into one file."""
    out = df.orderBy(*order_by).select(column)
    if single_file:
        out = out.coalesce(1)
    out.write.text(path)
