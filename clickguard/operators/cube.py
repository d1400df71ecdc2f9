"""Views and viewers by day, category and device type, with subtotals, from partial results per arrival day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.time import SECONDS_PER_DAY
from clickguard.operators.parse import parse_views
from clickguard.operators.reports import broadcast_if_small
from clickguard.sinks.landing import arrival_date

DIMENSIONS = ["event_date", "category", "device_type"]
LG_K = 13  # log2 of a sketch's registers; the standard error of an estimate is about 0.9 %


def cube_parts(views: DataFrame, items: DataFrame) -> DataFrame:
    """One row per arrival date and combination of dimensions: the number of views and a mergeable sketch of their addresses.

    Views without a time or of items that aren't in ``items`` are left out.
    """
    event_date = F.date_from_unix_date(F.floor(F.col("epoch_s") / SECONDS_PER_DAY).cast("int")).alias("event_date")
    side = broadcast_if_small(items.select("item_id", F.rtrim("category").alias("category")))
    rows = parse_views(views).where("epoch_s is not null and item_id is not null").join(side, "item_id")
    viewers = F.hll_sketch_agg(F.concat(F.lit("#"), "ip"), LG_K)  # sketches skip empty strings, which are addresses here
    keys = [arrival_date().alias("arrival_date"), event_date, "category", "device_type"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"), viewers.alias("viewers"))


def view_cube(parts: DataFrame) -> DataFrame:
    """Totals for every subset of the dimensions: ``dimensions, event_date, category, device_type, views, viewers_est``."""
    level = F.grouping_id()
    sums = parts.cube(*DIMENSIONS).agg(level.alias("level"), F.sum("views").alias("views"), F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("viewers_est"))
    names = [F.when(F.col("level").bitwiseAND(F.lit(4 >> i)) == 0, F.lit(name)) for i, name in enumerate(DIMENSIONS)]
    return sums.select(F.concat_ws(",", *names).alias("dimensions"), *DIMENSIONS, "views", "viewers_est")
