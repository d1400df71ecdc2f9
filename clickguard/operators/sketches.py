"""Approximate summaries of the view log: heavy hitters, reach and rate quantiles.

* Heavy hitters use ``approx_top_k``, a DataSketches frequent-items sketch. Each
  task keeps a bounded number of counters, however many distinct items there
  are; with 10,000 tracked items a count is off by less than 0.05 % of all rows.
* Reach per item is a DataSketches HLL sketch (``hll_sketch_agg``). Small
  groups stay compact coupon lists, exact up to rare hash collisions, and
  large ones switch to a fixed 2^lg_k-register HLL, so the shuffle holds small
  sketches for the many rarely viewed items and bounded ones for hot items.
* Rate quantiles use Spark's Greenwald-Khanna ``percentile_approx`` over exact
  per-address counts; its rank error is 1 / accuracy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.parsing import parse_item_id
from clickguard.operators.detection import known_groups
from clickguard.operators.ordering import top_k

# Items that a sketch keeps counters for.
TRACKED_ITEMS = 10_000


def approx_top_items(views: DataFrame, k: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Estimated ``k`` most viewed items in one pass: ``rank, item_id, views_est``."""
    # One entry more is asked for, since unparsable ids may be counted as an item of their own.
    top = views.select(parse_item_id("item_id").alias("item_id")).agg(F.expr(f"approx_top_k(item_id, {k + 1}, {tracked})").alias("top"))
    items = top.select(F.inline("top")).where(F.col("item").isNotNull())
    ranked = top_k(items.select(F.col("item").alias("item_id"), F.col("count").alias("views_est")), [F.desc("views_est"), F.asc("item_id")], k)
    return ranked.select("rank", "item_id", "views_est")


def _sketch_key(c: str):
    """The address with a fixed prefix: sketches skip empty strings, which are addresses here."""
    return F.concat(F.lit("#"), F.col(c))


def approx_distinct_ips_per_item(views: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct IPs per parsed item id: ``item_id, ips_est``.

    With ``lg_k=14`` the relative standard error of large counts is about 0.8%.
    """
    sketches = (
        views.where(F.col("ip").isNotNull())
        .groupBy(parse_item_id("item_id").alias("item_id"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key("ip"), lg_k)).cast("bigint").alias("ips_est"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return sketches.where(known_groups("item_id", "_rows")).select("item_id", "ips_est")


def approx_ip_rate_quantiles(views: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Quantiles of views per address: ``quantile, views``."""
    per_ip = views.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("views"))
    qs = list(quantiles)
    est = per_ip.agg(F.percentile_approx("views", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("views"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.views").cast("bigint").alias("views")
    )
