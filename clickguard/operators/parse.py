"""Typing and quarantine of landed records.

Parsing never drops a row: an unparsable value becomes NULL. Quarantine sets
aside the rows that the reports cannot use, with the reasons, so that clean and
quarantined rows together are the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.functions.parsing import parse_epoch_s, parse_item_id, parse_stars, strip_ws
from clickguard.functions.time import bucket_start

PARSED_VIEW_COLUMNS = ["record_id", "arrival_ts", "item_id", "epoch_s", "device_type", "ip"]
PARSED_REVIEW_COLUMNS = PARSED_VIEW_COLUMNS + ["review_title", "review_text", "stars"]


def parse_views(views: DataFrame) -> DataFrame:
    """Landed views with ``item_id`` and ``epoch_s`` as BIGINT; other columns unchanged."""
    return views.select(
        "record_id",
        "arrival_ts",
        parse_item_id("item_id").alias("item_id"),
        parse_epoch_s("date_timestamp").alias("epoch_s"),
        "device_type",
        "ip",
    )


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Landed reviews with ``item_id``, ``epoch_s`` and ``stars`` typed."""
    return reviews.select(
        "record_id",
        "arrival_ts",
        parse_item_id("item_id").alias("item_id"),
        parse_epoch_s("date_timestamp").alias("epoch_s"),
        "device_type",
        "ip",
        "review_title",
        "review_text",
        parse_stars("stars").alias("stars"),
    )


def with_time_bucket(df: DataFrame, seconds: int = 1, epoch_col: str = "epoch_s") -> DataFrame:
    """Add ``bucket_start``, the start of the ``seconds``-wide bucket holding the event."""
    return df.withColumn("bucket_start", bucket_start(epoch_col, seconds))


def view_time_buckets(views: DataFrame, seconds: int = 3600) -> DataFrame:
    """Each parsed view with its bucket key: ``record_id, ip, epoch_s, bucket_start``."""
    parsed = parse_views(views).select("record_id", "ip", "epoch_s")
    return with_time_bucket(parsed, seconds)


def _missing_ip(c="ip") -> Column:
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def view_checks() -> dict:
    """Checks of a landed view, by reason name, in reason order; True means the check fails."""
    return {
        "item_id": parse_item_id("item_id").isNull(),
        "epoch": parse_epoch_s("date_timestamp").isNull(),
        "ip": _missing_ip(),
    }


def review_checks() -> dict:
    return {**view_checks(), "stars": parse_stars("stars").isNull()}


def _reasons(checks: dict) -> Column:
    return F.array_compact(F.array(*[F.when(fail, F.lit(name)) for name, fail in checks.items()]))


def with_reasons(df: DataFrame, checks: dict) -> DataFrame:
    return df.withColumn("reasons", _reasons(checks))


def write_checked(df: DataFrame, checks: dict, path: str) -> None:
    """Write rows in one pass into ``status=clean`` and ``status=quarantine`` folders.

    Quarantined rows carry their ``reasons``; clean rows carry an empty list.
    """
    labelled = with_reasons(df, checks)
    status = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    labelled.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)


def read_quarantine(spark, path: str) -> DataFrame:
    """Quarantined rows with reasons; the status predicate prunes to their folder."""
    return spark.read.parquet(path).where(F.col("status") == "quarantine").drop("status")
