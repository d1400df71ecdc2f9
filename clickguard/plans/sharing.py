"""Copies of the logs for analysts outside the team."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators.addresses import hide_addresses, key_table
from clickguard.session import work_folder
from clickguard.sources.tables import read_table, table_path

SHARED = {"views": "view_log", "reviews": "review_log", "blocklist": "ip_blocklist"}


def write_shared_copies(spark: SparkSession, root: str, out: str, key: bytes) -> None:
    """Write both logs and the blocklist below ``out`` with a code in place of each address.

    The copies are tables like the originals, so every job runs on ``out`` as it does on ``root``. The same key gives the same
    codes in every run; it isn't written anywhere.
    """
    keys = key_table(spark, key)
    for table in SHARED.values():
        hide_addresses(read_table(spark, root, table), keys).write.mode("overwrite").parquet(table_path(out, table))


def share_logs_without_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Both logs and the blocklist, shared under a key of this run: ``source, record_id, ip_code`` of every row."""
    out = work_folder(spark, "share_logs_without_addresses")
    write_shared_copies(spark, root, out, secrets.token_bytes(32))
    views, reviews, blocklist = (
        read_table(spark, out, table).select(
            F.lit(source).alias("source"),
            F.lit(None).cast("bigint").alias("record_id") if source == "blocklist" else "record_id",
            F.col("ip").alias("ip_code"),
        )
        for source, table in SHARED.items()
    )
    return views.union(reviews).union(blocklist)
