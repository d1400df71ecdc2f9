"""A hot key holding a third of all rows: results stay exact and the hot partition is split."""

import pytest
from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.operators import detection, filtering

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture
def skewed_views(spark):
    n = 30000
    ids = spark.range(n).repartition(8)
    hot = F.col("id") % 3 == 0  # a third of all rows come from one carrier address
    ip = F.when(hot, F.lit("100.64.0.1")).otherwise(F.format_string("10.0.%d.%d", (F.col("id") % 50).cast("int"), (F.col("id") % 7).cast("int")))
    return ids.select(
        F.col("id").alias("record_id"),
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        (F.col("id") % 100).cast("string").alias("item_id"),
        (F.lit(1_800_000_000) + F.col("id") % 5000).cast("string").alias("date_timestamp"),
        F.lit("mobile").alias("device_type"),
        ip.alias("ip"),
    )


def test_shuffled_filter_with_a_hot_address_is_exact_and_split(spark, skewed_conf, skewed_views):
    blocklist = spark.createDataFrame([("100.64.0.1", None), ("10.0.1.1", None)], schemas.BLOCKLIST)
    kept = filtering.filter_blocked(skewed_views, blocklist, broadcast_bytes=0)
    hot_free = skewed_views.where(~F.col("ip").isin("100.64.0.1", "10.0.1.1"))
    rows = kept.collect()
    assert sorted(r.record_id for r in rows) == sorted(r.record_id for r in hot_free.select("record_id").collect())
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "LeftAnti" in plan
    assert "skew=true" in plan


def test_detection_with_a_hot_address_is_exact(spark, skewed_views):
    got = {r.ip: (r.peak_amount, r.n_buckets) for r in detection.suspicious_ips(skewed_views, 5).collect()}
    assert got == {"100.64.0.1": (2, 0)} or "100.64.0.1" not in got
    activity = {r.ip: r.views for r in detection.ip_activity(skewed_views).collect()}
    assert activity["100.64.0.1"] == 10000


def test_shuffled_branches_match_broadcast_ones(spark, skewed_views):
    blocklist = spark.createDataFrame([("100.64.0.1", None), ("10.0.1.1", None), ("9.9.9.9", None)], schemas.BLOCKLIST)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    reviews = skewed_views.limit(100)
    assert rows(filtering.blocked_ip_impact(skewed_views, reviews, blocklist, broadcast_bytes=0)) == rows(
        filtering.blocked_ip_impact(skewed_views, reviews, blocklist)
    )
    assert rows(filtering.blocked_traffic_by_hour(skewed_views, blocklist, broadcast_bytes=0)) == rows(
        filtering.blocked_traffic_by_hour(skewed_views, blocklist)
    )
    impact = {r.ip: r.views_removed for r in filtering.blocked_ip_impact(skewed_views, reviews, blocklist).collect()}
    assert impact["100.64.0.1"] == 10000 and impact["9.9.9.9"] == 0


def test_stale_entries_same_on_both_branches(spark, skewed_views):
    blocklist = spark.createDataFrame([("100.64.0.1", None), ("9.9.9.9", None)], schemas.BLOCKLIST)
    reviews = skewed_views.limit(10)
    a = sorted(r.ip for r in filtering.stale_blocklist_entries(blocklist, skewed_views, reviews).collect())
    b = sorted(r.ip for r in filtering.stale_blocklist_entries(blocklist, skewed_views, reviews, broadcast_bytes=0).collect())
    assert a == b == ["9.9.9.9"]
