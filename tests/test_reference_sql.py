"""Every job with reference SQL returns exactly what that SQL returns in DuckDB."""

import pytest

from clickguard.plans import backfill, catalog, daily, demand, detection, filtering, logs, reports, reviews, streams, summaries
from clickguard.testing import diff, duckdb_rows

CASES = [
    (detection.parse_view_records, detection.PARSE_VIEW_RECORDS_SQL),
    (detection.parse_review_records, detection.PARSE_REVIEW_RECORDS_SQL),
    (detection.view_time_buckets, detection.VIEW_TIME_BUCKETS_SQL),
    (detection.ip_bucket_counts, detection.IP_BUCKET_COUNTS_SQL),
    (detection.suspicious_ips_per_second, detection.SUSPICIOUS_IPS_PER_SECOND_SQL),
    (detection.suspicious_ips_hourly, detection.SUSPICIOUS_IPS_HOURLY_SQL),
    (detection.suspicious_ips_average, detection.SUSPICIOUS_IPS_AVERAGE_SQL),
    (detection.rank_bursts, detection.RANK_BURSTS_SQL),
    (detection.compare_detection_rules, detection.COMPARE_DETECTION_RULES_SQL),
    (detection.threshold_sweep, detection.THRESHOLD_SWEEP_SQL),
    (detection.late_view_records, detection.LATE_VIEW_RECORDS_SQL),
    (detection.detect_and_block_ips, detection.DETECT_AND_BLOCK_IPS_SQL),
    (detection.ip_sessions, detection.IP_SESSIONS_SQL),
    (backfill.backfill_daily_runs, backfill.BACKFILL_DAILY_RUNS_SQL),
    (demand.viewed_next_items, demand.VIEWED_NEXT_ITEMS_SQL),
    (demand.item_view_surges, demand.ITEM_VIEW_SURGES_SQL),
    (catalog.refresh_item_catalog, catalog.REFRESH_ITEM_CATALOG_SQL),
    (filtering.blocked_networks, filtering.BLOCKED_NETWORKS_SQL),
    (filtering.current_blocklist, filtering.CURRENT_BLOCKLIST_SQL),
    (filtering.filter_blocked_views, filtering.FILTER_BLOCKED_VIEWS_SQL),
    (filtering.filter_blocked_reviews, filtering.FILTER_BLOCKED_REVIEWS_SQL),
    (filtering.append_filtered_views, filtering.APPEND_FILTERED_VIEWS_SQL),
    (filtering.filter_audit, filtering.FILTER_AUDIT_SQL),
    (filtering.blocked_ip_impact, filtering.BLOCKED_IP_IMPACT_SQL),
    (filtering.stale_blocklist_entries, filtering.STALE_BLOCKLIST_ENTRIES_SQL),
    (filtering.blocked_traffic_by_hour, filtering.BLOCKED_TRAFFIC_BY_HOUR_SQL),
    (reports.top_items, reports.TOP_ITEMS_SQL),
    (daily.bot_free_top_items, daily.BOT_FREE_TOP_ITEMS_SQL),
    (reports.top_categories, reports.TOP_CATEGORIES_SQL),
    (reports.device_distribution, reports.DEVICE_DISTRIBUTION_SQL),
    (reports.average_ratings, reports.AVERAGE_RATINGS_SQL),
    (reports.popular_items_report, reports.POPULAR_ITEMS_REPORT_SQL),
    (reports.popular_categories_report, reports.POPULAR_CATEGORIES_REPORT_SQL),
    (reports.device_report, reports.DEVICE_REPORT_SQL),
    (reports.item_rating_report, reports.ITEM_RATING_REPORT_SQL),
    (reports.top_items_per_category, reports.TOP_ITEMS_PER_CATEGORY_SQL),
    (reports.enrich_views, reports.ENRICH_VIEWS_SQL),
    (reports.unknown_item_views, reports.UNKNOWN_ITEM_VIEWS_SQL),
    (catalog.load_item_catalog, catalog.LOAD_ITEM_CATALOG_SQL),
    (catalog.rejected_catalog_rows, catalog.REJECTED_CATALOG_ROWS_SQL),
    (catalog.renumber_catalog, catalog.RENUMBER_CATALOG_SQL),
    (catalog.load_or_build_catalog, catalog.LOAD_OR_BUILD_CATALOG_SQL),
    (catalog.write_catalog_csv, catalog.WRITE_CATALOG_CSV_SQL),
    (catalog.export_item_catalog, catalog.EXPORT_ITEM_CATALOG_SQL),
    (catalog.split_item_dump, catalog.SPLIT_ITEM_DUMP_SQL),
    (reviews.complete_reviews, reviews.COMPLETE_REVIEWS_SQL),
    (reviews.spam_labelling_job, reviews.SPAM_LABELLING_JOB_SQL),
    (reviews.spam_share_by_item, reviews.SPAM_SHARE_BY_ITEM_SQL),
    (reviews.spam_rules_vs_labels, reviews.SPAM_RULES_VS_LABELS_SQL),
    (reviews.quarantine_bad_views, reviews.QUARANTINE_BAD_VIEWS_SQL),
    (reviews.quarantine_bad_reviews, reviews.QUARANTINE_BAD_REVIEWS_SQL),
    (reviews.dedupe_view_records, reviews.DEDUPE_VIEW_RECORDS_SQL),
    (reviews.dedupe_review_records, reviews.DEDUPE_REVIEW_RECORDS_SQL),
    (reviews.mark_unviewed_reviews, reviews.MARK_UNVIEWED_REVIEWS_SQL),
    (logs.read_tsv_logs, logs.READ_TSV_LOGS_SQL),
    (logs.convert_tsv_to_json, logs.CONVERT_TSV_TO_JSON_SQL),
    (logs.write_review_tsv, logs.WRITE_REVIEW_TSV_SQL),
    (logs.partition_views_by_hour, logs.PARTITION_VIEWS_BY_HOUR_SQL),
    (streams.land_view_stream, streams.LAND_VIEW_STREAM_SQL),
    (streams.land_review_stream, streams.LAND_REVIEW_STREAM_SQL),
    (streams.stream_suspicious_ips, streams.STREAM_SUSPICIOUS_IPS_SQL),
    (streams.stream_filter_views, streams.STREAM_FILTER_VIEWS_SQL),
    (streams.stream_device_counts, streams.STREAM_DEVICE_COUNTS_SQL),
    (streams.stream_item_view_counts, streams.STREAM_ITEM_VIEW_COUNTS_SQL),
    (streams.stream_average_ratings, streams.STREAM_AVERAGE_RATINGS_SQL),
    (streams.stream_spam_labels, streams.STREAM_SPAM_LABELS_SQL),
    (streams.stream_dedupe_views, streams.STREAM_DEDUPE_VIEWS_SQL),
    (streams.stream_viewed_reviews, streams.STREAM_VIEWED_REVIEWS_SQL),
    (summaries.build_item_summary, summaries.BUILD_ITEM_SUMMARY_SQL),
    (summaries.landing_quality_report, summaries.LANDING_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    df = job(spark, root)
    rows = df.collect()
    assert rows, "the job returned no rows"
    ref_cols, ref_rows = duckdb_rows(root, sql)
    assert diff(df.columns, rows, ref_cols, ref_rows) == ""
