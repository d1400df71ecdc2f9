"""Review and record-quality jobs: completeness, spam, quarantine, retries."""

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators import dedupe, parse, reviewers, reviews
from clickguard.operators.reports import broadcast_if_small
from clickguard.plans.reference_sql import PARSED_REVIEWS, PARSED_VIEWS, epoch_sql, item_id_sql, non_blank_sql, spam_any_sql, spam_flags_sql, spam_reasons_sql, stars_sql, strip_ws
from clickguard.session import work_folder
from clickguard.sources.tables import read_table


def complete_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose title and text both hold visible content."""
    return reviews.complete_reviews(read_table(spark, root, "review_log"))


def spam_labelling_job(spark: SparkSession, root: str) -> DataFrame:
    """Label every review as spam or not, with reasons, and store the labelled reviews."""
    path = f"{work_folder(spark, 'spam_labelling_job')}/labelled"
    reviews.label_spam(read_table(spark, root, "review_log")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def spam_share_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and spam reviews per item."""
    return reviews.spam_share_by_item(read_table(spark, root, "review_log"))


def spam_rules_vs_labels(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each spam rule against moderators' labels."""
    return reviews.spam_rules_vs_labels(read_table(spark, root, "review_log"), read_table(spark, root, "review_labels"))


def _quarantine(spark, root, table, checks, job):
    base = f"{work_folder(spark, job)}/checked"
    parse.write_checked(read_table(spark, root, table), checks, base)
    return parse.read_quarantine(spark, base)


def quarantine_bad_views(spark: SparkSession, root: str) -> DataFrame:
    """Set aside unusable landed views with reasons; clean views are stored apart."""
    return _quarantine(spark, root, "view_log", parse.view_checks(), "quarantine_bad_views")


def quarantine_bad_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Set aside unusable landed reviews with reasons; clean reviews are stored apart."""
    return _quarantine(spark, root, "review_log", parse.review_checks(), "quarantine_bad_reviews")


def dedupe_view_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed views with delivery retries removed."""
    return dedupe.dedupe_records(read_table(spark, root, "view_log"))


def dedupe_review_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed reviews with delivery retries removed."""
    return dedupe.dedupe_records(read_table(spark, root, "review_log"))


def mark_unviewed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Each review with whether its address had viewed the item in the week before."""
    landed = read_table(spark, root, "review_log")
    parsed = parse.parse_reviews(landed)
    # Few views are of an item that the address reviews; the others go before anything is sorted.
    pairs = broadcast_if_small(parsed.select(*reviewers.PAIR).distinct())
    views = parse.parse_views(read_table(spark, root, "view_log")).join(pairs, reviewers.PAIR, "left_semi")
    return reviewers.mark_viewed(parse.parse_reviews(dedupe.dedupe_records(landed)), reviewers.activity(parsed, views))


# Reference SQL of the jobs above, over the tables by name.
COMPLETE_REVIEWS_SQL = f"""SELECT * FROM review_log
WHERE {non_blank_sql('review_title')} AND {non_blank_sql('review_text')}"""

SPAM_LABELLING_JOB_SQL = f"""SELECT record_id, arrival_ts, item_id, date_timestamp, device_type, ip, review_title, review_text,
       stars, len(spam_reasons) > 0 AS is_spam, spam_reasons
FROM (SELECT *, {spam_reasons_sql()} AS spam_reasons FROM review_log)"""

SPAM_SHARE_BY_ITEM_SQL = f"""WITH r AS (SELECT {item_id_sql('item_id')} AS item_id, {spam_any_sql()} AS spam FROM review_log)
SELECT item_id, count(*) AS reviews, count(*) FILTER (WHERE spam) AS spam_reviews,
       count(*) FILTER (WHERE spam) / count(*) AS spam_share
FROM r WHERE item_id IS NOT NULL GROUP BY item_id"""

_FLAGS = spam_flags_sql()

SPAM_RULES_VS_LABELS_SQL = f"""WITH one AS (
  SELECT DISTINCT ON (record_id) record_id, {', '.join(f'{v} AS {k}' for k, v in _FLAGS.items())}
  FROM review_log),
j AS (SELECT l.is_spam AS label, one.*, (link OR phrase OR symbols OR shouting) AS "any"
      FROM review_labels l JOIN one USING (record_id)),
rules AS (
  SELECT 'link' AS rule, link AS hit, label FROM j UNION ALL
  SELECT 'phrase', phrase, label FROM j UNION ALL
  SELECT 'symbols', symbols, label FROM j UNION ALL
  SELECT 'shouting', shouting, label FROM j UNION ALL
  SELECT 'any', "any", label FROM j),
agg AS (
  SELECT rule, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit AND label) AS true_positives,
         count(*) FILTER (WHERE label) AS labelled_spam
  FROM rules GROUP BY rule)
SELECT rule, flagged, true_positives, labelled_spam,
       CASE WHEN flagged > 0 THEN true_positives / flagged END AS precision,
       CASE WHEN labelled_spam > 0 THEN true_positives / labelled_spam END AS recall
FROM agg"""


def _quarantine_sql(table: str, with_stars: bool) -> str:
    checks = [
        f"CASE WHEN {item_id_sql('item_id')} IS NULL THEN 'item_id' END",
        f"CASE WHEN {epoch_sql('date_timestamp')} IS NULL THEN 'epoch' END",
        f"CASE WHEN coalesce({strip_ws('ip')} = '', true) THEN 'ip' END",
    ]
    if with_stars:
        checks.append(f"CASE WHEN {stars_sql('stars')} IS NULL THEN 'stars' END")
    return f"""SELECT * FROM (SELECT *, list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL) AS reasons FROM {table})
WHERE len(reasons) > 0"""


QUARANTINE_BAD_VIEWS_SQL = _quarantine_sql("view_log", False)
QUARANTINE_BAD_REVIEWS_SQL = _quarantine_sql("review_log", True)

DEDUPE_VIEW_RECORDS_SQL = "SELECT DISTINCT ON (record_id) * FROM view_log ORDER BY record_id, arrival_ts"
DEDUPE_REVIEW_RECORDS_SQL = "SELECT DISTINCT ON (record_id) * FROM review_log ORDER BY record_id, arrival_ts"

MARK_UNVIEWED_REVIEWS_SQL = f"""WITH {PARSED_VIEWS}, {PARSED_REVIEWS},
once AS (SELECT DISTINCT ON (record_id) record_id, ip, item_id, epoch_s FROM parsed_reviews),
found AS (
  SELECT r.record_id, max(v.epoch_s) AS last_view_s
  FROM once r JOIN parsed_views v ON v.ip = r.ip AND v.item_id = r.item_id AND v.epoch_s BETWEEN r.epoch_s - 604800 AND r.epoch_s
  GROUP BY r.record_id)
SELECT record_id, ip, item_id, epoch_s, last_view_s,
       CASE WHEN ip IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL THEN last_view_s IS NOT NULL END AS viewed
FROM once LEFT JOIN found USING (record_id)"""
