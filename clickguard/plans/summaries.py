"""Summary jobs: what an analyst opens first about items, copied reviews and deliveries."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import catalog, filtering, parse, summaries
from clickguard.plans.reference_sql import (
    KEPT_REVIEWS_SUBQUERY,
    KEPT_VIEWS_SUBQUERY,
    VALID_ITEMS,
    epoch_sql,
    item_id_sql,
    ratings_sql,
    spam_any_sql,
)
from clickguard.plans.reviews import QUARANTINE_BAD_REVIEWS_SQL, QUARANTINE_BAD_VIEWS_SQL
from clickguard.session import work_folder
from clickguard.sources.tables import read_table


def build_item_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store one table of all valid items with traffic, reach, reviews, spam and rating, free of blocked traffic."""
    blocklist = read_table(spark, root, "ip_blocklist")
    size = filtering.blocklist_size(blocklist)
    views, reviews = (filtering.filter_blocked(read_table(spark, root, t), blocklist, size=size) for t in ("view_log", "review_log"))
    path = f"{work_folder(spark, 'build_item_summary')}/items"
    items = catalog.valid_items(read_table(spark, root, "catalog_rows"))
    summaries.item_summary(items, views, reviews).write.parquet(path)
    return spark.read.parquet(path)


def copied_review_texts(spark: SparkSession, root: str) -> DataFrame:
    """Review texts posted from several addresses, and how many of those reviews the spam rules catch."""
    return summaries.copied_texts(read_table(spark, root, "review_log"))


def landing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of both logs day by day: landed, repeated, unusable and late records."""
    views = summaries.delivery_by_day(read_table(spark, root, "view_log"), parse.view_checks())
    reviews = summaries.delivery_by_day(read_table(spark, root, "review_log"), parse.review_checks())
    return views.select(F.lit("views").alias("log"), "*").union(reviews.select(F.lit("reviews").alias("log"), "*"))


# Reference SQL of the jobs above, over the tables by name.
BUILD_ITEM_SUMMARY_SQL = f"""WITH {VALID_ITEMS},
v AS (SELECT {item_id_sql('item_id')} AS item_id, count(*) AS views, count(DISTINCT ip) AS viewers FROM {KEPT_VIEWS_SUBQUERY} GROUP BY 1),
r AS (SELECT {item_id_sql('item_id')} AS item_id, count(*) AS reviews, count(*) FILTER (WHERE {spam_any_sql()}) AS spam_reviews
      FROM {KEPT_REVIEWS_SUBQUERY} GROUP BY 1),
s AS ({ratings_sql(KEPT_REVIEWS_SUBQUERY)})
SELECT item_id, title, category, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers, coalesce(reviews, 0) AS reviews,
       coalesce(spam_reviews, 0) AS spam_reviews, coalesce(n_reviews, 0) AS rated_reviews, avg_stars
FROM valid_items LEFT JOIN v USING (item_id) LEFT JOIN r USING (item_id) LEFT JOIN s USING (item_id)"""

COPIED_REVIEW_TEXTS_SQL = f"""WITH one AS (SELECT DISTINCT ON (record_id) * FROM review_log ORDER BY record_id, arrival_ts),
t AS (SELECT trim(regexp_replace(translate(review_text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
                                 '[\\p{{Z}}\\t\\n\\x0B\\f\\r\\x{{85}}]+', ' ', 'g')) AS text,
             ip, {item_id_sql('item_id')} AS item_id, {spam_any_sql()} AS spam
      FROM one WHERE ip IS NOT NULL)
SELECT text, count(*) AS reviews, count(DISTINCT ip) AS ips, count(DISTINCT item_id) AS items, count(*) FILTER (WHERE spam) AS spam_reviews
FROM t WHERE text <> '' GROUP BY text HAVING count(DISTINCT ip) >= 2"""


def _deliveries_sql(log: str, table: str, bad: str) -> str:
    day = "CAST(floor(epoch_us(arrival_ts) / 86400000000) AS INTEGER)"
    return f"""SELECT '{log}' AS log, DATE '1970-01-01' + d.day AS arrival_date, coalesce(landed, 0) AS landed,
       coalesce(retries, 0) AS retries, coalesce(bad, 0) AS bad, coalesce(late, 0) AS late
FROM (SELECT CAST(unnest(range(min({day}), max({day}) + 1)) AS INTEGER) AS day FROM {table}) d
LEFT JOIN (SELECT {day} AS day, count(*) AS landed, count(*) - count(DISTINCT record_id) AS retries,
                  count(*) FILTER (WHERE floor(epoch_us(arrival_ts) / 1000000) - {epoch_sql('date_timestamp')} > 90000) AS late
           FROM {table} GROUP BY 1) n ON n.day = d.day
LEFT JOIN (SELECT {day} AS day, count(*) AS bad FROM ({bad}) GROUP BY 1) b ON b.day = d.day"""


LANDING_QUALITY_REPORT_SQL = f"""{_deliveries_sql('views', 'view_log', QUARANTINE_BAD_VIEWS_SQL)}
UNION ALL {_deliveries_sql('reviews', 'review_log', QUARANTINE_BAD_REVIEWS_SQL)}"""
