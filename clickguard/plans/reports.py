"""Report jobs: popular items and categories, device mix, ratings and catalog gaps.

The ``*_report`` jobs work on traffic with blocked addresses removed and store
the report table; the plain ones describe all landed traffic.
"""

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators import catalog, filtering, parse, reports
from clickguard.plans.reference_sql import (
    KEPT_REVIEWS_SUBQUERY,
    KEPT_VIEWS,
    KEPT_VIEWS_SUBQUERY,
    PARSED_VIEWS,
    VALID_ITEMS,
    device_sql,
    item_id_sql,
    ratings_sql,
    top_categories_sql,
    top_items_sql,
)
from clickguard.session import work_folder
from clickguard.sources.tables import read_table


def _valid_items(spark, root):
    return catalog.valid_items(read_table(spark, root, "catalog_rows"))


def _kept(spark, root, table):
    return filtering.filter_blocked(read_table(spark, root, table), read_table(spark, root, "ip_blocklist"))


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Store a report table as Parquet and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """Ten most viewed items over all landed views."""
    return reports.top_items(read_table(spark, root, "view_log"), 10)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Ten most viewed categories over all landed views."""
    return reports.top_categories(read_table(spark, root, "view_log"), _valid_items(spark, root), 10)


def device_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Views per device type over all landed views, with shares."""
    return reports.device_distribution(read_table(spark, root, "view_log"))


def average_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Average stars per item over all landed reviews."""
    return reports.average_ratings(read_table(spark, root, "review_log"))


def popular_items_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten most viewed items once blocked traffic is removed; stored as a report table."""
    r = reports.top_items(_kept(spark, root, "view_log"), 10)
    return write_report(r, f"{work_folder(spark, 'popular_items_report')}/report")


def popular_categories_report(spark: SparkSession, root: str) -> DataFrame:
    """Ten most viewed categories once blocked traffic is removed; stored as a report table."""
    r = reports.top_categories(_kept(spark, root, "view_log"), _valid_items(spark, root), 10)
    return write_report(r, f"{work_folder(spark, 'popular_categories_report')}/report")


def device_report(spark: SparkSession, root: str) -> DataFrame:
    """Device mix once blocked traffic is removed; stored as a report table."""
    r = reports.device_distribution(_kept(spark, root, "view_log"))
    return write_report(r, f"{work_folder(spark, 'device_report')}/report")


def item_rating_report(spark: SparkSession, root: str) -> DataFrame:
    """Average stars per item once blocked reviews are removed; stored as a report table."""
    r = reports.average_ratings(_kept(spark, root, "review_log"))
    return write_report(r, f"{work_folder(spark, 'item_rating_report')}/report")


def top_items_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Three most viewed items of each category once blocked traffic is removed."""
    return reports.top_items_per_category(_kept(spark, root, "view_log"), _valid_items(spark, root), 3)


def enrich_views(spark: SparkSession, root: str) -> DataFrame:
    """Parsed views with the valid item's title and category."""
    parsed = parse.parse_views(read_table(spark, root, "view_log"))
    return reports.enrich_views(parsed, _valid_items(spark, root))


def unknown_item_views(spark: SparkSession, root: str) -> DataFrame:
    """Viewed item ids missing from the catalog file, with view counts."""
    return reports.unknown_item_views(read_table(spark, root, "view_log"), read_table(spark, root, "catalog_rows"))


# Reference SQL of the jobs above, over the tables by name.
TOP_ITEMS_SQL = top_items_sql("view_log")
TOP_CATEGORIES_SQL = top_categories_sql("view_log")
DEVICE_DISTRIBUTION_SQL = device_sql("view_log")
AVERAGE_RATINGS_SQL = ratings_sql("review_log")

POPULAR_ITEMS_REPORT_SQL = top_items_sql(KEPT_VIEWS_SUBQUERY)
POPULAR_CATEGORIES_REPORT_SQL = top_categories_sql(KEPT_VIEWS_SUBQUERY)
DEVICE_REPORT_SQL = device_sql(KEPT_VIEWS_SUBQUERY)
ITEM_RATING_REPORT_SQL = ratings_sql(KEPT_REVIEWS_SUBQUERY)

TOP_ITEMS_PER_CATEGORY_SQL = f"""WITH {VALID_ITEMS}, {KEPT_VIEWS},
counts AS (SELECT {item_id_sql('item_id')} AS item_id, count(*) AS views FROM kept_views GROUP BY 1),
ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY views DESC, item_id) AS INTEGER) AS rank,
         item_id, views
  FROM counts JOIN valid_items USING (item_id))
SELECT * FROM ranked WHERE rank <= 3"""

ENRICH_VIEWS_SQL = f"""WITH {PARSED_VIEWS}, {VALID_ITEMS}
SELECT record_id, item_id, epoch_s, device_type, ip, title, category
FROM parsed_views JOIN valid_items USING (item_id)"""

UNKNOWN_ITEM_VIEWS_SQL = f"""WITH counts AS (SELECT {item_id_sql('item_id')} AS item_id, count(*) AS views FROM view_log GROUP BY 1)
SELECT item_id, views FROM counts
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalog_rows WHERE item_id IS NOT NULL)"""

