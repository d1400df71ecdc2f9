"""Reports: most viewed items and categories, device mix and item ratings.

Every report aggregates before it joins: views are counted per item first (one
row per item after a partial and a final aggregate), and only those counts meet
the catalog. Top-k uses ``orderBy().limit()``, which Spark plans as a per-partition
top-k with a small merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.parsing import parse_item_id, parse_stars
from clickguard.operators.detection import known_groups
from clickguard.operators.ordering import top_k, top_k_per_group
from clickguard.operators.reviews import complete_reviews
from clickguard.functions.text import DEFAULT_RULES, SpamRules, spam_rule_flags


def item_view_counts(views: DataFrame) -> DataFrame:
    """Views per parsed item id (NULL ids ignored): ``item_id, views``."""
    counts = views.groupBy(parse_item_id("item_id").alias("item_id")).agg(F.count(F.lit(1)).alias("views"))
    return counts.where(known_groups("item_id", "views"))


def rank_items(item_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of per-item counts (``item_id, views``), ties to the smaller id."""
    ranked = top_k(item_counts, [F.desc("views"), F.asc("item_id")], k)
    return ranked.select("rank", "item_id", "views")


def top_items(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed items, ties to the smaller id: ``rank, item_id, views``."""
    return rank_items(item_view_counts(views), k)


def categories_from_item_counts(item_counts: DataFrame, items: DataFrame) -> DataFrame:
    """Views per category of valid items from per-item counts: ``category, views``."""
    return (
        item_counts.join(items.select("item_id", "category"), "item_id")
        .groupBy("category")
        .agg(F.sum("views").cast("bigint").alias("views"))
    )


def category_view_counts(views: DataFrame, items: DataFrame) -> DataFrame:
    """Views per category of valid items: ``category, views``."""
    return categories_from_item_counts(item_view_counts(views), items)


def rank_categories(category_counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(category_counts, [F.desc("views"), F.asc("category")], k)
    return ranked.select("rank", "category", "views")


def top_categories(views: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed categories, ties by category text: ``rank, category, views``."""
    return rank_categories(category_view_counts(views, items), k)


def views_by_item_and_device(views: DataFrame) -> DataFrame:
    """One compact aggregate that the item, category and device reports all derive from.

    ``item_id`` (parsed, NULL kept as a group), ``device_type``, ``views``.
    """
    return views.groupBy(parse_item_id("item_id").alias("item_id"), "device_type").agg(
        F.count(F.lit(1)).alias("views")
    )


def item_counts_from_cube(cube: DataFrame) -> DataFrame:
    return cube.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.sum("views").cast("bigint").alias("views"))


def device_counts_from_cube(cube: DataFrame) -> DataFrame:
    return cube.groupBy("device_type").agg(F.sum("views").cast("bigint").alias("views"))


def top_items_per_category(views: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed items of each category: ``category, rank, item_id, views``."""
    counts = item_view_counts(views).join(items.select("item_id", "category"), "item_id")
    ranked = top_k_per_group(counts, "category", [F.desc("views"), F.asc("item_id")], k)
    return ranked.select("category", "rank", "item_id", "views")


def device_distribution(views: DataFrame) -> DataFrame:
    """Views per device type exactly as written (NULL is a group): ``device_type, views, share``.

    The total is summed over the grouped rows, one per device value, so the
    events are scanned once.
    """
    return device_shares(views.groupBy("device_type").agg(F.count(F.lit(1)).alias("views")))


def device_shares(device_counts: DataFrame) -> DataFrame:
    """Add each device value's share of all views to ``device_type, views``.

    Device types are free text, so there may be very many: their total is one row that is sent to all of them.
    """
    total = device_counts.agg(F.sum("views").alias("_total"))
    joined = device_counts.join(F.broadcast(total))
    return joined.select("device_type", "views", (F.col("views") / F.col("_total")).alias("share"))


def rated_reviews(reviews: DataFrame, rules: SpamRules = DEFAULT_RULES) -> DataFrame:
    """Reviews that count for ratings: complete, not spam, parsable item and stars.

    Returns ``item_id, stars``.
    """
    flags = spam_rule_flags(rules)
    spam = F.lit(False)
    for f in flags.values():
        spam = spam | f
    return (
        complete_reviews(reviews)
        .where(~spam)
        .select(parse_item_id("item_id").alias("item_id"), parse_stars("stars").alias("stars"))
        .where(F.col("item_id").isNotNull() & F.col("stars").isNotNull())
    )


def _ratings(candidates: DataFrame) -> DataFrame:
    """Mean parsed stars per parsed item id over candidate reviews.

    Items and stars are parsed inside the aggregate: a NULL star is not
    counted, and the NULL item group is dropped afterwards, so each field is
    parsed once per row.
    """
    stars = parse_stars("stars")
    counts = candidates.groupBy(parse_item_id("item_id").alias("item_id")).agg(
        F.count(stars).alias("n_reviews"), F.sum(stars).alias("_star_sum")
    )
    return counts.where(known_groups("item_id", "n_reviews")).select(
        "item_id", "n_reviews", (F.col("_star_sum").cast("double") / F.col("n_reviews")).alias("avg_stars")
    )


def average_ratings(reviews: DataFrame, rules: SpamRules = DEFAULT_RULES) -> DataFrame:
    """Mean stars per item over rated reviews: ``item_id, n_reviews, avg_stars``."""
    flags = spam_rule_flags(rules)
    spam = F.lit(False)
    for f in flags.values():
        spam = spam | f
    return _ratings(complete_reviews(reviews).where(~spam))


def average_ratings_from_labelled(labelled: DataFrame) -> DataFrame:
    """Mean stars per item from reviews already labelled with ``is_spam``."""
    return _ratings(complete_reviews(labelled).where(~F.col("is_spam")))


def unknown_item_views(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parsed item ids absent from every catalog row, with their view counts."""
    known = catalog.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return item_view_counts(views).join(known, "item_id", "left_anti")


# Largest catalog, in bytes of text, sent whole to every executor for a row-level join.
CATALOG_BROADCAST_BYTES = 128 << 20


def broadcast_if_small(side: DataFrame, broadcast_bytes: int = CATALOG_BROADCAST_BYTES) -> DataFrame:
    """Mark a catalog side of a join for broadcast if its measured size allows it."""
    strings = [c for c, kind in side.dtypes if kind == "string"]
    text = F.octet_length(F.concat_ws("", *strings)) + F.lit(64)  # and what a row takes besides its text
    return F.broadcast(side) if (side.agg(F.sum(text)).first()[0] or 0) <= broadcast_bytes else side


def enrich_views(parsed_views: DataFrame, items: DataFrame, how: str = "inner", broadcast_bytes: int = CATALOG_BROADCAST_BYTES) -> DataFrame:
    """Parsed views with the item's title and category; unknown items drop out of an inner join, a left join keeps every view.

    Item popularity is highly skewed, so the catalog side is measured first and
    broadcast when it fits: the views then stream through without a shuffle.
    A larger catalog falls back to a shuffled join.
    """
    side = broadcast_if_small(items.select("item_id", "title", "category"), broadcast_bytes)
    if how == "inner":
        parsed_views = parsed_views.where(F.col("item_id").isNotNull())
    return parsed_views.join(side, "item_id", how).select(
        "record_id", "item_id", "epoch_s", "device_type", "ip", "title", "category"
    )
