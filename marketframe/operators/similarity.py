"""Companies whose monthly returns moved alike.

Per ticker and month: change from the month's first to its last close.
Per company (all tickers with the same cleaned name) and month: the mean of
its tickers' rounded changes. Two differently named companies are similar
in a year when they have the same set of months, at least ``min_months`` of
them, and changes within ``threshold`` points in every month.

Every frame carries ``year``, so one plan serves a single year or all years.

Pair search never compares all pairs. Each company is reduced to a month
bitmask and its changes in month order, its shape; the cells ``floor(change /
threshold)`` of the first few months form a blocking key. Two similar shapes
differ by at most one cell in each blocked month, so exploding one side to
half of its neighbouring cells and equi-joining on (year, mask, cells) meets
every similar pair exactly once; the full month-by-month test then runs only
on those candidates. The small per-company table feeding both sides is
checkpointed once, so the feed is read once.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import format_pair_line, date_parts, pair_label, pct_change, round_places, within_threshold
from marketframe.operators.bars import current_bars, filter_date_range
from marketframe.operators.components import connected_components
from marketframe.operators.sectors import attach_company
from marketframe.schemas import PERCENT
from marketframe.session import materialize

MONTHS = list(range(1, 13))


def _dec(x) -> Decimal:
    return x if isinstance(x, Decimal) else Decimal(str(x))


def ticker_month_changes(feed: DataFrame, year: int | None = 2017) -> DataFrame:
    """Per ticker, year and month: change from first to last current close; null changes drop out."""
    bars = current_bars(feed, required=("close",), columns=("close",))
    if year is not None:
        bars = filter_date_range(bars, f"{year:04d}-01-01", f"{year:04d}-12-31")
    year_of, month_of = date_parts("trade_date")
    monthly = bars.groupBy("ticker", year_of.alias("year"), month_of.alias("month")).agg(
        F.min_by("close", "trade_date").alias("first_close"), F.max_by("close", "trade_date").alias("last_close")
    )
    return monthly.select(
        "ticker", "year", "month", pct_change("first_close", "last_close").alias("change_pct")
    ).where(F.col("change_pct").isNotNull())


def company_month_change(ticker_changes: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company, year and month: unweighted mean of its tickers' changes, rounded half up to 5 places.

    The mean divides the exact sum by the count with 15 decimals before the
    final rounding, so it is exact for any realistic number of tickers.
    """
    named = attach_company(ticker_changes, companies, ("name",))
    agg = named.groupBy("name", "year", "month").agg(
        F.sum("change_pct").cast(PERCENT).alias("total"), F.count(F.lit(1)).alias("n_tickers")
    )
    mean = round_places(F.try_divide("total", F.col("n_tickers").cast("decimal(10,0)")), 5).cast(PERCENT)
    return agg.select("name", "year", "month", mean.alias("change_pct"), "n_tickers")


def company_vectors(monthly: DataFrame) -> DataFrame:
    """Per company and year: 12-slot change vector (null gaps), month list, bitmask and compact values."""
    slots = [F.max(F.when(F.col("month") == m, F.col("change_pct"))) for m in MONTHS]
    agg = monthly.groupBy("name", "year").agg(
        F.array(*slots).alias("changes"),
        F.array_sort(F.collect_list("month")).alias("months"),
        F.sum(F.expr("shiftleft(1, month - 1)")).cast("int").alias("mask"),
    )
    return agg.select(
        "name",
        "year",
        "changes",
        F.size("months").cast("int").alias("n_months"),
        "months",
        "mask",
        F.array_compact("changes").alias("values"),
    )


def month_coverage(vectors: DataFrame) -> DataFrame:
    """Per company: number of months with a change and the sorted month numbers."""
    return vectors.select("name", "year", "n_months", "months")


def _cell(value: F.Column, threshold: Decimal) -> F.Column:
    if threshold == 0:
        return value.cast(PERCENT).cast("string")
    return F.floor(value / F.lit(threshold)).cast("long")


def _half_neighbourhood(dims: int) -> list[tuple[int, ...]]:
    """A cell's offsets to itself and to one of each two opposite neighbours."""
    return [offset for offset in product((-1, 0, 1), repeat=dims) if offset >= (0,) * dims]


def similar_vector_pairs(
    vectors: DataFrame, threshold=1, min_months: int = 6, block_months: int = 4
) -> DataFrame:
    """Ordered pairs of differently named companies with the same months and every gap within ``threshold``.

    Companies with equal changes, such as those that never moved, count as one
    shape during the search. A shape looks for others in its own cell of the
    first ``block_months`` changes and in half of the neighbouring ones, since
    the opposite half finds it in turn; with ``threshold`` 0 only equal shapes
    are similar. Each added month divides the shapes per cell, and so the
    candidates, by the spread of that month's changes; four months keep
    crowded cells small at any realistic scale. Companies join their shapes in
    the end, so a shape of very many companies is a hot key of that join only,
    where adaptive execution splits it.
    """
    t = _dec(threshold)
    dims = max(0, min(block_months, min_months)) if t else 0
    shape = ["year", "mask", "values"]
    eligible = vectors.where(F.col("n_months") >= min_months)
    base = materialize(eligible.select("name", *shape, "n_months", "months", "changes"))
    shapes = materialize(base.groupBy(*shape).agg(F.count(F.lit(1)).alias("n_companies")))
    equal = shapes.where("n_companies > 1").select("year", "mask", F.col("values").alias("values_a"), F.col("values").alias("values_b"))

    linked = equal
    if t:
        cells = [_cell(F.get(F.col("values"), d), t) for d in range(dims)]
        offsets = F.array(*[F.struct(*[F.lit(x).alias(f"o{d}") for d, x in enumerate(o)]) for o in _half_neighbourhood(dims)])
        keys = ["year", "mask", *[f"c{d}" for d in range(dims)]]
        build = shapes.select("year", "mask", F.col("values").alias("values_b"), *[c.alias(f"c{d}") for d, c in enumerate(cells)])
        probe = shapes.select("year", "mask", F.col("values").alias("values_a"), F.explode(offsets).alias("o"), *[c.alias(f"own{d}") for d, c in enumerate(cells)])
        moved = [(F.col(f"own{d}") + F.col(f"o.o{d}")).alias(f"c{d}") for d in range(dims)]
        same_cell = F.forall(F.array(*[F.col(f"o.o{d}") == 0 for d in range(dims)]), lambda x: x)
        probe = probe.select("year", "mask", "values_a", same_cell.alias("same_cell"), *moved)
        close_everywhere = F.forall(
            F.zip_with("values_a", "values_b", lambda x, y: within_threshold(x, y, t)), lambda ok: ok
        )
        found = probe.join(build, keys).where((~F.col("same_cell") | (F.col("values_a") < F.col("values_b"))) & close_everywhere)
        turned = F.struct(F.col("values_b").alias("values_a"), F.col("values_a").alias("values_b"))
        both = found.select("year", "mask", F.explode(F.array(F.struct("values_a", "values_b"), turned)).alias("pair"))
        linked = equal.unionByName(both.select("year", "mask", "pair.*"))

    def companies(side: str) -> DataFrame:
        return base.withColumnsRenamed({c: f"{c}_{side}" for c in ("name", "values", "changes")})

    pairs = (
        materialize(linked)
        .join(companies("a"), ["year", "mask", "values_a"])
        .join(companies("b").drop("n_months", "months"), ["year", "mask", "values_b"])
    )
    return pairs.where("name_a != name_b").select("year", "name_a", "name_b", "n_months", "months", "changes_a", "changes_b")


def month_pair_gaps(monthly: DataFrame, threshold=1, min_months: int = 6) -> DataFrame:
    """Per month: ordered pairs of companies with equal month counts (at least ``min_months``) within ``threshold``.

    A band join on the change, blocked by (year, month, month count, cell)
    with the probing side replicated to the three neighbouring cells.
    """
    t = _dec(threshold)
    per_company = F.count(F.lit(1)).over(Window.partitionBy("name", "year")).cast("int")
    rows = monthly.withColumn("n_months", per_company).where(F.col("n_months") >= min_months)
    rows = materialize(
        rows.select("name", "year", "month", "change_pct", "n_months", _cell(F.col("change_pct"), t).alias("cell"))
    )
    b = rows.select(F.col("name").alias("name_b"), "year", "month", F.col("change_pct").alias("change_b"), "n_months", "cell")
    a = rows.select(F.col("name").alias("name_a"), "year", "month", F.col("change_pct").alias("change_a"), "n_months", "cell")
    if t != 0:
        a = a.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("off")).select(
            "name_a", "year", "month", "change_a", "n_months", (F.col("cell") + F.col("off")).alias("cell")
        )
    joined = a.join(b, ["year", "month", "n_months", "cell"])
    gap = F.abs(F.col("change_a") - F.col("change_b")).cast(PERCENT)
    return joined.where((F.col("name_a") != F.col("name_b")) & within_threshold("change_a", "change_b", t)).select(
        "year", "name_a", "name_b", "month", gap.alias("gap"), "n_months"
    )


def fully_matched_pairs(gaps: DataFrame) -> DataFrame:
    """Relational division: pairs whose matched months number their month count (so the month sets agree)."""
    return (
        gaps.groupBy("year", "name_a", "name_b", "n_months")
        .agg(F.count(F.lit(1)).alias("matched"))
        .where(F.col("matched") == F.col("n_months"))
        .select("year", "name_a", "name_b", "n_months")
    )


def pair_month_detail(pairs: DataFrame) -> DataFrame:
    """One row per similar ordered pair and shared month, with both changes and the pair label."""
    slots = F.arrays_zip(
        F.sequence(F.lit(1), F.lit(12)).alias("month"),
        F.col("changes_a").alias("change_a"),
        F.col("changes_b").alias("change_b"),
    )
    exploded = pairs.select("year", "name_a", "name_b", F.explode(slots).alias("s"))
    return exploded.where(F.col("s.change_a").isNotNull()).select(
        "year",
        pair_label("name_a", "name_b").alias("pair_label"),
        F.col("s.month").cast("int").alias("month"),
        "name_a",
        F.col("s.change_a").alias("change_a"),
        "name_b",
        F.col("s.change_b").alias("change_b"),
    )


def pair_lines(pairs: DataFrame) -> DataFrame:
    """One readable text line per similar ordered pair."""
    return pairs.select(
        "year", "name_a", "name_b", format_pair_line("name_a", "name_b", "changes_a", "changes_b").alias("line")
    )


def similar_pairs_next_year(vectors: DataFrame) -> DataFrame:
    """Each pair of companies similar in a year, once, with the gap between their changes in the following year.

    ``n_months_next`` counts the months of that year in which both have a
    change. Without any, the largest gap and ``still_similar`` are null.
    """
    vectors = materialize(vectors)
    pairs = materialize(similar_vector_pairs(vectors).where("name_a < name_b").select("year", "name_a", "name_b"))
    after = (F.col("year") - 1).alias("year")
    next_a, next_b = (vectors.select(after, F.col("name").alias(f"name_{s}"), F.col("changes").alias(f"next_{s}")) for s in "ab")
    gaps = F.array_compact(F.zip_with("next_a", "next_b", lambda x, y: F.abs(x - y)))
    n_months = F.coalesce(F.when(gaps.isNotNull(), F.size(gaps)), F.lit(0))
    again = pairs.select(after, "name_a", "name_b", F.lit(True).alias("again"))
    return (
        pairs.join(next_a, ["year", "name_a"], "left")
        .join(next_b, ["year", "name_b"], "left")
        .join(again, ["year", "name_a", "name_b"], "left")
        .select(
            *("year", "name_a", "name_b"),
            n_months.alias("n_months_next"),
            F.array_max(gaps).cast(PERCENT).alias("max_gap_next"),
            F.when(n_months > 0, F.coalesce("again", F.lit(False))).alias("still_similar"),
        )
    )


def similar_neighbours(pairs: DataFrame) -> DataFrame:
    """Per company: its similar companies sorted by code point, and their number."""
    return (
        pairs.groupBy("year", F.col("name_a").alias("name"))
        .agg(F.array_sort(F.collect_list("name_b")).alias("neighbours"))
        .select("year", "name", "neighbours", F.size("neighbours").cast("int").alias("n"))
    )


def similar_company_clusters(pairs: DataFrame) -> DataFrame:
    """Per company with a similar company: the smallest name in its component and the component size."""
    vertex = lambda name: F.struct("year", F.col(name).alias("name"))
    edges = pairs.where(F.col("name_a") < F.col("name_b")).select(vertex("name_a").alias("src"), vertex("name_b").alias("dst"))
    labels = materialize(connected_components(edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex.year").alias("year"),
        F.col("vertex.name").alias("name"),
        F.col("component.name").alias("cluster"),
        "cluster_size",
    )


def company_return_clusters(vectors: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """KMeans over companies' 12-month change vectors; one row per company.

    A missing month counts as the mean of the company's other months, so gaps
    do not make a company look flat. Training and assignment run as Spark ML
    jobs over the vector table; training that has not settled after
    ``max_iter`` steps is an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    known = F.filter("changes", lambda x: x.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    vectors = materialize(vectors.withColumn("usual", F.coalesce(total / F.nullif(F.size(known), F.lit(0)), F.lit(0.0))))
    feats = vectors.select(
        "name",
        "year",
        "n_months",
        array_to_vector(F.transform("changes", lambda x: F.coalesce(x.cast("double"), F.col("usual")))).alias("features"),
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(feats)
    if model.hasSummary and model.summary.numIter >= max_iter:
        raise RuntimeError(f"the clusters still moved after {max_iter} steps")
    return model.transform(feats).select("name", "year", F.col("cluster").cast("int"), "n_months")
