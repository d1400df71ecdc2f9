"""Physical plans: pruned scans, no Python in the hot path, no global sort where none is needed."""

import pytest

from clickguard.plans import detection, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_items_reads_one_column_and_stays_in_the_jvm(spark, sf0001):
    p = plan(reports.top_items(spark, sf0001))
    assert "ReadSchema: struct<item_id:string>" in p
    assert "TakeOrderedAndProject" in p
    assert "Python" not in p


def test_detection_reads_two_columns_and_aggregates_partially(spark, sf0001):
    p = plan(detection.suspicious_ips_per_second(spark, sf0001))
    assert "ReadSchema: struct<date_timestamp:string,ip:string>" in p
    assert "partial_count" in p
    assert "Python" not in p and "Sort " not in p


def test_popular_items_filter_broadcasts_the_checked_blocklist(spark, sf0001):
    from clickguard.operators import filtering, reports as ops
    from clickguard.sources.tables import read_table

    kept = filtering.filter_blocked(read_table(spark, sf0001, "view_log"), read_table(spark, sf0001, "ip_blocklist"))
    p = plan(ops.top_items(kept))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_time_and_item_parsing_run_once_per_row(spark, sf0001):
    from clickguard.plans import reports as report_jobs

    p = plan(detection.suspicious_ips_per_second(spark, sf0001))
    assert p.count("{1,12}") == 1
    p = plan(report_jobs.top_items(spark, sf0001))
    assert p.count("^-?[0-9]+") == 1


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001):
    from clickguard.plans import reports as report_jobs

    p = plan(report_jobs.top_items_per_category(spark, sf0001))
    limit_at = p.rfind("WindowGroupLimit")
    exchange_at = p.find("Exchange hashpartitioning(category")
    assert exchange_at != -1 and limit_at > exchange_at


READ_ONLY_JOBS = [
    "parse_view_records", "view_time_buckets", "ip_bucket_counts", "suspicious_ips_hourly", "suspicious_ips_average",
    "rank_bursts", "compare_detection_rules", "threshold_sweep", "late_view_records", "ip_sessions",
    "top_categories", "device_distribution", "average_ratings", "top_items_per_category", "enrich_views",
    "unknown_item_views", "complete_reviews", "spam_share_by_item", "spam_rules_vs_labels",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_the_plan(spark, sf0001, name):
    from clickguard.plans import detection as d
    from clickguard.plans import reports as r
    from clickguard.plans import reviews as v

    job = next(getattr(m, name) for m in (d, r, v) if hasattr(m, name))
    p = plan(job(spark, sf0001))
    assert "Python" not in p and "ArrowEval" not in p and "InPandas" not in p
