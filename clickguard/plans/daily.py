"""The daily run: detect, block, filter, write, report.

1. Flag IPs with more than ``threshold`` views in one second and upsert them
   into the blocklist store.
2. Remove every view and review of a stored address and overwrite the
   filtered JSON outputs; input and kept counts are observed during the write.
3. Build the reports from the logs and the stored blocklist, reading only the
   columns they need instead of parsing the written JSON. The views are scanned
   once into a compact per-item-and-device count table, from which the item,
   category and device reports are derived; reviews are labelled once and the
   ratings come from the labelled Parquet output.

Every output is overwritten, so running the day twice gives the same files;
the blocklist store only grows and a rerun adds nothing to it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickguard.operators import catalog, detection, filtering, reports, reviews
from clickguard.plans.filtering import filter_and_write
from clickguard.plans.reference_sql import IP_SECONDS, PARSED_VIEWS, top_items_sql
from clickguard.session import checkpoint_root, work_folder
from clickguard.sinks.blocklist import read_blocklist, seed_blocklist, upsert_blocklist
from clickguard.sources.tables import read_table

log = logging.getLogger(__name__)

MANIFEST = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def run_pipeline(
    spark: SparkSession,
    views: DataFrame,
    review_log: DataFrame,
    catalog_rows: DataFrame,
    store: str,
    out: str,
    threshold: int = 5,
    top: int = 10,
    rule: str = "per_second",
) -> DataFrame:
    """Run the whole chain into ``out``; returns a manifest ``output, path, rows``.

    ``rule`` picks the detection rule: ``per_second`` (default), ``hourly`` or
    ``average``.
    """
    rules = {
        "per_second": lambda: detection.suspicious_ips(views, threshold, 1),
        "hourly": lambda: detection.suspicious_ips_hourly(views, threshold),
        "average": lambda: detection.suspicious_ips_average(views, threshold),
    }
    if rule not in rules:
        raise ValueError(f"unknown rule {rule!r}; choose one of {sorted(rules)}")
    flagged = rules[rule]().select("ip")
    added = upsert_blocklist(spark, flagged, store)
    blocklist = read_blocklist(spark, store)
    manifest = [("blocklist_added", store, added.count())]

    v_path, r_path = f"{out}/filtered_views", f"{out}/filtered_reviews"
    v_report = filter_and_write(views, blocklist, v_path)
    r_report = filter_and_write(review_log, blocklist, r_path)
    manifest += [("filtered_views", v_path, v_report.kept_rows), ("filtered_reviews", r_path, r_report.kept_rows)]

    size = filtering.blocklist_size(blocklist)
    kept_views, kept_reviews = (filtering.filter_blocked(df, blocklist, size=size) for df in (views, review_log))
    items = catalog.valid_items(catalog_rows)

    cube_path = f"{out}/view_counts"
    reports.views_by_item_and_device(kept_views).write.mode("overwrite").parquet(cube_path)
    cube = spark.read.parquet(cube_path)
    item_counts = reports.item_counts_from_cube(cube)

    labelled_path = f"{out}/labelled_reviews"
    reviews.label_spam(kept_reviews).write.mode("overwrite").parquet(labelled_path)
    labelled = spark.read.parquet(labelled_path)

    outputs = {
        "popular_items": reports.rank_items(item_counts, top),
        "popular_categories": reports.rank_categories(reports.categories_from_item_counts(item_counts, items), top),
        "device_distribution": reports.device_shares(reports.device_counts_from_cube(cube)),
        "item_ratings": reports.average_ratings_from_labelled(labelled),
    }
    for name, df in outputs.items():
        path = f"{out}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    manifest.append(("labelled_reviews", labelled_path, spark.read.parquet(labelled_path).count()))
    log.info("daily run into %s: %s", out, manifest)
    return spark.createDataFrame(manifest, MANIFEST)


def bot_free_top_items(spark: SparkSession, root: str, threshold: int = 5, k: int = 10) -> DataFrame:
    """The ten most viewed items once traffic from stored and newly detected bots is removed.

    The blocklist is the stored one plus every address the per-second rule
    flags now; nothing is written.
    """
    views = read_table(spark, root, "view_log")
    # The flagged set is small and used twice (size check and filter), so it
    # is fixed once with a reliable checkpoint instead of being detected twice.
    checkpoint_root(spark)
    flagged = detection.suspicious_ips(views, threshold, 1).select("ip").checkpoint()
    blocklist = read_table(spark, root, "ip_blocklist").select("ip").union(flagged)
    return reports.top_items(filtering.filter_blocked(views, blocklist), k)


def daily_clickstream_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain over the landed tables, with the stored blocklist as the starting store."""
    base = work_folder(spark, "daily_clickstream_run")
    store = f"{base}/blocklist"
    seed_blocklist(read_table(spark, root, "ip_blocklist"), store)
    return run_pipeline(
        spark,
        read_table(spark, root, "view_log"),
        read_table(spark, root, "review_log"),
        read_table(spark, root, "catalog_rows"),
        store,
        f"{base}/out",
    )


# Reference SQL of bot_free_top_items, over the tables by name.
BOT_FREE_TOP_ITEMS_SQL = top_items_sql(
    f"""(WITH {PARSED_VIEWS}, {IP_SECONDS},
     blocked AS (SELECT ip FROM ip_blocklist UNION ALL SELECT ip FROM ip_seconds WHERE amount > 5)
     SELECT * FROM view_log WHERE ip NOT IN (SELECT ip FROM blocked))"""
)
