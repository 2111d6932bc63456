"""Cases in which results were once lost or mislabelled, with rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketframe.operators.components import connected_components
from marketframe.operators.sampling import sample_exact
from marketframe.plans import curation, jobs
from marketframe.plans.catalog import fully_matched_pairs, month_coverage
from marketframe.session import check_shared
from marketframe.sources.feed_text import classify_lines
from marketframe.sources.tables import read_bar_feed
from marketframe.streaming import maintained
from tests.helpers import bars, tuples


def test_long_chain_is_one_component(spark):
    chain = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chain.union(spark.createDataFrame([(900, 901), (5, 5), (77, 77)], "src long, dst long")))
    assert tuples(found.groupBy("component").count(), ["component"]) == [(0, 151), (900, 2)]


def test_components_of_no_edges_are_empty(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_records_that_arrive_inside_the_last_merged_batch_are_merged(spark, tmp_path):
    day = {"ticker": "AA", "open": 1, "adj_close": 1, "low": 1, "high": 2, "volume": 5}
    feed = bars(spark, [day | {"close": 1, "trade_date": "2020-01-01"}, day | {"close": 2, "trade_date": "2020-01-01"}])
    early = feed.where("close = 1")
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    curation.bar_upsert_merge(spark, early, table, quarantine)
    grown = curation.bar_upsert_merge(spark, feed, table, quarantine)
    assert [float(r["close"]) for r in grown.collect()] == [2.0]


def classified(spark, lines):
    rows = [("drop.csv", i, line) for i, line in enumerate(lines)]
    return classify_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))


def test_lines_of_very_many_quotes_get_a_reason(spark):
    rows = classified(spark, ['"' * 1_000_000, '"' * 1_000_001 + ","]).select("kind", "reason").collect()
    assert [tuple(r) for r in rows] == [("reject", "field_count")] * 2


def test_commas_inside_quotes_do_not_split(spark):
    row = classified(spark, ['AB,AMEX,"Xyz, ""Best"" Inc.",Energy,']).select("kind", "company.name").first()
    assert tuple(row) == ("company", 'Xyz, "Best" Inc.')


def test_volume_is_a_whole_number_in_plain_digits(spark):
    volumes = ["5.0", "5.", "3.8e+05", "3e5", "+12", "-3", "9223372036854775808", "7"]
    rows = classified(spark, [f"AB,1,1,1,1,1,{v},2018-01-02" for v in volumes]).orderBy("line_no")
    assert [r["price"]["volume"] for r in rows.collect()] == [None, None, None, None, 12, -3, None, 7]


def test_parsing_steps_are_not_copied_into_each_other(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "feed_lines.parquet"))
    plan = classify_lines(lines).where("kind = 'reject'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") < 40


def test_published_tables_show_their_files(spark, sf0001, tmp_path):
    feed, lines = (os.path.join(sf0001, f"{n}.parquet") for n in ("bar_feed", "feed_lines"))
    run = jobs.run_curate_bars(spark, feed, str(tmp_path), table="curated_for_test")
    assert spark.table("curated_for_test").count() == spark.read.parquet(f"{run}/bars").count() > 0
    for _ in range(2):
        run = jobs.run_split_drops(spark, lines, str(tmp_path))
    assert spark.read.parquet(f"{run}/prices").count() > 0


def test_reports_run_from_csv(spark, sf0001, tmp_path):
    feed = read_bar_feed(spark, os.path.join(sf0001, "bar_feed.parquet"))
    columns = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "trade_date"]
    path = str(tmp_path / "prices.csv")
    feed.coalesce(1).sortWithinPartitions("received_at").select(*columns).write.csv(path)
    from_csv = jobs.run_ticker_summary(spark, path, str(tmp_path / "a"), table="summary_from_csv")
    from_parquet = jobs.run_ticker_summary(
        spark, os.path.join(sf0001, "bar_feed.parquet"), str(tmp_path / "b"), table="summary_from_parquet"
    )
    a, b = spark.read.parquet(from_csv), spark.read.parquet(from_parquet)
    assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0


def test_streams_read_a_single_file_and_a_folder(spark, sf0001, tmp_path):
    feed = read_bar_feed(spark, os.path.join(sf0001, "bar_feed.parquet"))
    feed.repartition(3).write.parquet(str(tmp_path / "bar_feed.parquet"))
    for number, folder in enumerate((sf0001, str(tmp_path))):
        root = str(tmp_path / f"stream{number}")
        query = maintained.stream_bar_upsert(maintained.read_feed_stream(spark, folder, "bar_feed.parquet"), root)
        query.awaitTermination()
        found = maintained.read_upserted_bars(spark, root)
        expected = curation.curated_bars(feed)
        assert found.count() == expected.count() > 0


def test_sample_groups_only_needed_buckets(spark):
    rows = spark.range(20_000).withColumn("v", F.col("id") % 7)
    sample = sample_exact(rows, 50, 3)
    assert sample.count() == 50
    assert sample_exact(rows, 20, 3).exceptAll(sample).count() == 0
    assert sample_exact(rows, 0, 3).count() == 0
    assert sample_exact(rows.limit(0), 5, 3).count() == 0


def test_company_queries_take_a_year(spark, sf0001):
    assert month_coverage(spark, sf0001, year=2016).count() > 0
    assert month_coverage(spark, sf0001, year=1900).count() == 0
    assert fully_matched_pairs(spark, sf0001, year=1900).count() == 0


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_scratch_on_one_machine_is_refused_on_a_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        check_shared("file:/spark-warehouse/_checkpoints", master)
    check_shared("hdfs://store/warehouse/_checkpoints", master)
    check_shared("/spark-warehouse/_checkpoints", "local[8]")
