"""Values at the edge of the parsing rules, and jobs at sizes where shortcuts show. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from clickguard.functions.parsing import parse_epoch_s, parse_item_id, parse_stars
from clickguard.operators import detection, filtering
from clickguard.operators.ordering import number_rows
from clickguard.operators.reports import enrich_views
from clickguard.plans.daily import run_pipeline
from clickguard.plans.filtering import filter_and_write
from clickguard.plans.logs import read_review_tsv
from clickguard.sinks.blocklist import read_blocklist, seed_blocklist
from clickguard.sinks.files import write_tsv_log
from clickguard.sources.logs import clean_line
from tests.helpers import blocklist_frame, reviews_frame, views_frame


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_row_numbers_are_dense_on_a_larger_table(spark, coalesce):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        df = spark.range(400_000).select(F.expr("(id * 7919) % 400000 AS id"), F.md5(F.col("id").cast("string")).alias("more"))
        got = number_rows(df, ["id"], "n")
        assert got.agg(F.count("*"), F.sum((F.col("n") == F.col("id") + 1).cast("int"))).first() == (400_000, 400_000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


@pytest.mark.parametrize("around", ["\u0085", "\u00a0", "\u2028", "\r\n", ""])
def test_white_space_around_fields_is_removed(spark, around):
    df = spark.createDataFrame([(f"{around}5{around}", f"{around}17.5{around}")], "a string, b string")
    assert df.select(parse_stars("a"), parse_item_id("a"), parse_epoch_s("b")).first() == (5, 5, 17)


def test_one_carriage_return_goes(spark):
    df = spark.createDataFrame([("x\r\r",), ("x\r",), ("x",)], "line string")
    assert [r[0] for r in df.select(clean_line("line")).collect()] == ["x\r", "x", "x"]


def test_a_review_without_any_value_is_read_back(spark, scratch):
    rows = reviews_frame(spark, [("1", "9.9.9.9", "t", "x", 5)])
    empty = rows.select(*[F.lit(None).cast(t).alias(c) for c, t in rows.dtypes])
    write_tsv_log(rows.union(empty), f"{scratch}/r", "reviews")
    got = sorted(map(tuple, read_review_tsv(spark, f"{scratch}/r").collect()))
    assert len(got) == 2 and got[0] == ("",) * 7


def test_left_enrichment_keeps_views_without_item(spark):
    views = spark.createDataFrame([(1, 1), (2, None), (3, 9)], "record_id bigint, item_id bigint")
    views = views.selectExpr("*", "0L epoch_s", "'d' device_type", "'i' ip")
    items = spark.createDataFrame([(1, "a", "2")], "item_id bigint, title string, category string")
    assert enrich_views(views, items, "left").count() == 3
    assert enrich_views(views, items).count() == 1


def test_blocklist_with_a_null_keeps_nothing(spark, scratch):
    views = views_frame(spark, [("1.1.1.1", 1, "mobile", 10)] * 3)
    report = filter_and_write(views, blocklist_frame(spark, ["2.2.2.2", None]), f"{scratch}/out")
    assert (report.input_rows, report.kept_rows) == (3, 0)


def test_audit_and_average_rule_shuffle_one_row_per_task_or_address(spark):
    views = views_frame(spark, [("1.1.1.1", 1, "mobile", 10)] * 6 + [("2.2.2.2", 1, "mobile", t) for t in range(6)])
    average = detection.suspicious_ips_average(views)
    assert [tuple(r) for r in average.collect()] == [("1.1.1.1", 6, 1, 6.0)]
    assert average._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 2  # listed in the initial and the final plan
    audit = filtering.filter_audit(views, blocklist_frame(spark, ["1.1.1.1"]))
    assert audit.first() == (12, 1, 6)
    assert "hashpartitioning(ip" not in audit._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]


def test_daily_run(spark, scratch):
    views = views_frame(spark, [("6.6.6.6", 1, "mobile", 10)] * 6 + [("1.1.1.1", 1, "desktop", 10), ("1.1.1.1", 2, "mobile", 99), ("3.3.3.3", 2, "mobile", 5)])
    reviews = reviews_frame(spark, [(1, "1.1.1.1", "good", "it works", 4), (1, "6.6.6.6", "bad", "no", 0), (2, "1.1.1.1", "buy", "www.x.y", 5)])
    items = spark.createDataFrame([(1, "a", "d", "3"), (2, "b", "d", "4")], "item_id bigint, title string, description string, category string")
    store = f"{scratch}/store"
    seed_blocklist(blocklist_frame(spark, ["3.3.3.3"]).withColumn("listed_at", F.current_timestamp()), store)
    for run, added in (("one", 1), ("two", 0)):
        manifest = {r.output: r for r in run_pipeline(spark, views, reviews, items, store, f"{scratch}/{run}").collect()}
        assert {r.ip for r in read_blocklist(spark, store).collect()} == {"3.3.3.3", "6.6.6.6"}
        assert [manifest[k].rows for k in ("blocklist_added", "filtered_views", "filtered_reviews")] == [added, 2, 2]
        read = lambda name: spark.read.parquet(manifest[name].path).collect()
        assert sorted((r.item_id, r.views) for r in read("popular_items")) == [(1, 1), (2, 1)]
        assert sorted((r.category, r.views) for r in read("popular_categories")) == [("3", 1), ("4", 1)]
        assert sorted(r.device_type for r in read("device_distribution")) == ["desktop", "mobile"]
        assert [(r.item_id, r.avg_stars) for r in read("item_ratings")] == [(1, 4.0)]
