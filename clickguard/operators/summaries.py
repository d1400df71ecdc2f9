"""Summary tables over the whole logs: items, copied review texts and daily deliveries.

Distinct addresses, items and record ids are counted with one row per pair first,
so an item, text or day that holds a large share of the rows is spread over tasks.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.parsing import WS_LITERAL, parse_epoch_s, parse_item_id, parse_stars
from clickguard.functions.text import non_blank
from clickguard.operators.dedupe import dedupe_records
from clickguard.operators.parse import with_reasons
from clickguard.operators.reviews import label_spam
from clickguard.sinks.landing import arrival_seconds


def item_summary(items: DataFrame, views: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per item with its views, distinct viewers, reviews, spam and mean stars; items without traffic have zeros."""
    item_id = parse_item_id("item_id").alias("item_id")
    traffic = views.groupBy(item_id).agg(F.count("*").alias("views"), F.countDistinct("ip").alias("viewers"))
    rated = non_blank("review_title") & non_blank("review_text") & ~F.col("is_spam")
    stars = F.when(rated, parse_stars("stars"))
    opinions = label_spam(reviews).groupBy(item_id).agg(
        F.count("*").alias("reviews"),
        F.count_if("is_spam").alias("spam_reviews"),
        F.count(stars).alias("rated_reviews"),
        F.avg(stars).alias("avg_stars"),
    )
    counts = ["views", "viewers", "reviews", "spam_reviews", "rated_reviews"]
    joined = items.select("item_id", "title", "category").join(traffic, "item_id", "left").join(opinions, "item_id", "left")
    return joined.select("item_id", "title", "category", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "avg_stars")


def copied_texts(reviews: DataFrame) -> DataFrame:
    """Review texts that two addresses or more have posted: ``text, reviews, ips, items, spam_reviews``.

    Case of A-Z and white space make no difference, and delivery retries count once.
    """
    lower = F.translate("review_text", string.ascii_uppercase, string.ascii_lowercase)
    text = F.trim(F.regexp_replace(lower, F.expr(f"concat('[', {WS_LITERAL}, ']+')"), F.lit(" ")))
    once = label_spam(dedupe_records(reviews).where(F.col("ip").isNotNull()))
    rows = once.select(text.alias("text"), "ip", parse_item_id("item_id").alias("item_id"), "is_spam").where("text <> ''")
    counts = rows.groupBy("text").agg(
        F.count("*").alias("reviews"),
        F.countDistinct("ip").alias("ips"),
        F.countDistinct("item_id").alias("items"),
        F.count_if("is_spam").alias("spam_reviews"),
    )
    return counts.where("ips >= 2")


def delivery_by_day(log: DataFrame, checks: dict, late_s: int = 90_000) -> DataFrame:
    """Per UTC arrival date, days without deliveries included: ``arrival_date, landed, retries, bad, late``.

    ``checks`` are those of the quarantine; a record is late if it arrives more than ``late_s`` seconds after its event.
    """
    arrival = arrival_seconds("arrival_ts")
    rows = with_reasons(log, checks).select(
        F.floor(arrival / 86400).cast("int").alias("day"),
        "record_id",
        (F.size("reasons") > 0).alias("bad"),
        (arrival - parse_epoch_s("date_timestamp") > late_s).alias("late"),
    )
    counts = rows.groupBy("day").agg(
        F.count("*").alias("landed"),
        (F.count("*") - F.countDistinct("record_id")).alias("retries"),
        F.count_if("bad").alias("bad"),
        F.count_if("late").alias("late"),
    )
    days = log.agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
    days = days.select(F.explode(F.expr("sequence(CAST(floor(first / 86400) AS INT), CAST(floor(last / 86400) AS INT))")).alias("day"))
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("landed", "retries", "bad", "late")]
    return days.join(counts, "day", "left").select(F.date_from_unix_date("day").alias("arrival_date"), *filled)
