"""Streaming jobs over the landed tables, run until the available input is processed.

Each job reads its table as a stream of files, keeps its checkpoint and output
in a fresh work folder, and returns the output read back once the stream has
caught up. Run with another trigger, the same queries keep running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickguard import schemas
from clickguard.plans import detection, filtering, logs, reports, reviews
from clickguard.plans.reference_sql import PARSED_VIEWS
from clickguard.session import work_folder
from clickguard.sinks.blocklist import read_blocklist, seed_blocklist
from clickguard.sinks.files import read_json
from clickguard.sources.tables import read_table, stream_table
from clickguard.streaming import jobs
from clickguard.streaming.landing import land_log_stream
from clickguard.streaming.sinks import read_batches, read_latest, run_to_end

# Most input, in bytes, of one landing batch, which is kept while its two outputs are written.
LANDING_BYTES = 16 << 30


def _land(spark: SparkSession, root: str, kind: str, job: str) -> DataFrame:
    base = work_folder(spark, job)
    lines = stream_table(spark, root, "log_lines", LANDING_BYTES)
    run_to_end(land_log_stream(lines, kind, f"{base}/landed", f"{base}/quarantine", f"{base}/_checkpoint", None))
    record = schemas.VIEW_RECORD if kind == "views" else schemas.REVIEW_RECORD
    schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())] + list(record.fields)
    )
    return read_json(spark, f"{base}/landed", schema).select(*schema.fieldNames())


def land_view_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land raw view log lines as JSON records by arrival hour, quarantining malformed lines."""
    return _land(spark, root, "views", "land_view_stream")


def land_review_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land raw review log lines as JSON records by arrival hour, quarantining malformed lines."""
    return _land(spark, root, "reviews", "land_review_stream")


def stream_suspicious_ips(spark: SparkSession, root: str) -> DataFrame:
    """Flag per-second bursts as views arrive and upsert them into a copy of the stored blocklist."""
    base = work_folder(spark, "stream_suspicious_ips")
    store = f"{base}/blocklist"
    seed_blocklist(read_table(spark, root, "ip_blocklist"), store)
    q = jobs.stream_suspicious_ips(stream_table(spark, root, "view_log"), store, f"{base}/flagged", f"{base}/_checkpoint")
    run_to_end(q)
    flagged = read_batches(spark, f"{base}/flagged", T.StructType([T.StructField("ip", T.StringType())]))
    return flagged.distinct()


def stream_filter_views(spark: SparkSession, root: str) -> DataFrame:
    """Filter arriving views against the blocklist store, rereading it every micro-batch."""
    base = work_folder(spark, "stream_filter_views")
    store = f"{base}/blocklist"
    seed_blocklist(read_table(spark, root, "ip_blocklist"), store)
    q = jobs.stream_filter_events(
        stream_table(spark, root, "view_log"), lambda: read_blocklist(spark, store), f"{base}/filtered", f"{base}/_checkpoint"
    )
    run_to_end(q)
    return read_batches(spark, f"{base}/filtered", schemas.VIEW_WIRE, "json", {"timestampFormat": schemas.JSON_TIMESTAMP_FORMAT})


def stream_device_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running view counts per device type."""
    base = work_folder(spark, "stream_device_counts")
    run_to_end(jobs.stream_device_counts(stream_table(spark, root, "view_log"), f"{base}/counts", f"{base}/_checkpoint"))
    return read_latest(spark, f"{base}/counts", ["device_type"])


def stream_item_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views per item and UTC event hour, updated as late views arrive."""
    base = work_folder(spark, "stream_item_view_counts")
    run_to_end(jobs.stream_item_view_counts(stream_table(spark, root, "view_log"), f"{base}/counts", f"{base}/_checkpoint"))
    return read_latest(spark, f"{base}/counts", ["item_id", "window_start"])


def stream_average_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Running average rating per item from rated reviews of unblocked addresses."""
    base = work_folder(spark, "stream_average_ratings")
    q = jobs.stream_average_ratings(
        stream_table(spark, root, "review_log"), read_table(spark, root, "ip_blocklist"), f"{base}/sums", f"{base}/_checkpoint"
    )
    run_to_end(q)
    return jobs.read_average_ratings(read_latest(spark, f"{base}/sums", ["item_id"]))


def stream_spam_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label arriving reviews and append them to the labelled output."""
    base = work_folder(spark, "stream_spam_labels")
    run_to_end(jobs.stream_spam_labels(stream_table(spark, root, "review_log"), f"{base}/labelled", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/labelled")


def stream_dedupe_views(spark: SparkSession, root: str) -> DataFrame:
    """Pass each view record on once as records arrive."""
    base = work_folder(spark, "stream_dedupe_views")
    run_to_end(jobs.stream_dedupe(stream_table(spark, root, "view_log"), f"{base}/deduped", f"{base}/_checkpoint"))
    return spark.read.schema(schemas.VIEW_WIRE).parquet(f"{base}/deduped")


def stream_viewed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Mark arriving reviews by whether the address had viewed the item, whichever of review and view arrives first."""
    base = work_folder(spark, "stream_viewed_reviews")
    run_to_end(*jobs.stream_viewed_reviews(stream_table(spark, root, "review_log"), stream_table(spark, root, "view_log"), base, f"{base}/_checkpoint"))
    return jobs.read_viewed_reviews(spark, base)


# Reference SQL: once caught up, each stream's output equals its batch job.
LAND_VIEW_STREAM_SQL = logs.LAND_VIEW_STREAM_SQL
LAND_REVIEW_STREAM_SQL = logs.LAND_REVIEW_STREAM_SQL
STREAM_SUSPICIOUS_IPS_SQL = detection.STREAM_SUSPICIOUS_IPS_SQL
STREAM_FILTER_VIEWS_SQL = filtering.FILTER_BLOCKED_VIEWS_SQL
STREAM_DEVICE_COUNTS_SQL = "SELECT device_type, count(*) AS views FROM view_log GROUP BY device_type"
STREAM_ITEM_VIEW_COUNTS_SQL = f"""WITH {PARSED_VIEWS}
SELECT item_id, to_timestamp(epoch_s - ((epoch_s % 3600) + 3600) % 3600) AS window_start, count(*) AS views
FROM parsed_views WHERE item_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL"""
STREAM_AVERAGE_RATINGS_SQL = reports.ITEM_RATING_REPORT_SQL
STREAM_SPAM_LABELS_SQL = reviews.SPAM_LABELLING_JOB_SQL
STREAM_DEDUPE_VIEWS_SQL = reviews.DEDUPE_VIEW_RECORDS_SQL
STREAM_VIEWED_REVIEWS_SQL = reviews.MARK_UNVIEWED_REVIEWS_SQL
