"""Samples of views from which totals can be estimated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.time import bucket_start


def sample_views(views: DataFrame, n: int = 20, seed: int = 7) -> DataFrame:
    """``n`` views of each device type and UTC hour, or all if there are fewer, each standing for some of its group.

    ``views`` are parsed, each record once; those without address or time are left out. A view weighs 1 / ``ip_views``,
    its address's views in the group, so heavy addresses don't crowd out others. Priority sampling: the ``n`` greatest weights over a random
    number from 0 to 1 are drawn, and the next greatest tells how many views each row ``stands_for``.
    The random number is a hash of seed and record id. No more than ``n`` + 1 views of an address are kept before groups are formed.
    """
    group = ["device_type", "bucket_start"]
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "record_id"), 11) + 1) / F.lit(float(1 << 53))
    rows = views.where("ip is not null and epoch_s is not null")
    rows = rows.select(*group[:1], bucket_start("epoch_s", 3600).alias("bucket_start"), "record_id", "item_id", "ip", chance.alias("chance"))
    counts = rows.groupBy(*group, "ip").agg(F.count(F.lit(1)).alias("ip_views"))
    first = Window.partitionBy(*group, "ip").orderBy("chance", "record_id")
    heads = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= n + 1).drop("place")
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"c.{c}")) for c in (*group, "ip")]
    heads = heads.alias("h").join(counts.alias("c"), same).select("h.*", "ip_views")
    heads = heads.withColumn("priority", 1 / (F.col("ip_views") * F.col("chance")))
    by_priority = Window.partitionBy(*group).orderBy(F.desc("priority"), "record_id")
    drawn = heads.withColumn("position", F.row_number().over(by_priority)).where(F.col("position") <= n + 1)
    bar = F.max(F.when(F.col("position") == n + 1, F.col("priority"))).over(Window.partitionBy(*group))
    drawn = drawn.withColumn("stands_for", F.greatest(F.lit(1.0), F.coalesce(bar * F.col("ip_views"), F.lit(1.0))))
    return drawn.where(F.col("position") <= n).select(*group, "position", "record_id", "item_id", "ip", "ip_views", "stands_for")
