"""Sudden rises in the views of single items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.time import bucket_start

HOUR = 3600


def _median_with_zeros(counts: Column, n: int) -> Column:
    """The median of ``n`` numbers (``n`` even), of which ``counts`` has those above zero."""
    ordered, zeros = F.sort_array(counts), n - F.size(counts)
    middle = [F.coalesce(F.when(F.lit(k) > zeros, F.get(ordered, F.lit(k - 1) - zeros)), F.lit(0)) for k in (n // 2, n // 2 + 1)]
    return (middle[0] + middle[1]) / 2


def item_surges(views: DataFrame, least: int = 10, times: float = 3.0, hours: int = 168) -> DataFrame:
    """Hours in which an item had ``least`` views or more, and over ``times`` its usual number: ``item_id, bucket_start, views, usual_views``.

    ``views`` are parsed, each record once. Usual is the median of the ``hours`` before, hours without views counting as
    0, so single bursts don't shift it. Items aren't judged until their first view lies that far back.
    Views are counted per item and hour first, so even the most popular item is one row an hour in the windows.
    """
    counts = views.groupBy("item_id", bucket_start("epoch_s", HOUR).alias("bucket_start")).agg(F.count(F.lit(1)).alias("views"))
    counts = counts.where("item_id is not null and bucket_start is not null")
    item = Window.partitionBy("item_id").orderBy("bucket_start")
    past = counts.withColumns({"first": F.min("bucket_start").over(item), "past": F.collect_list("views").over(item.rangeBetween(-hours * HOUR, -HOUR))})
    judged = past.where((F.col("views") >= least) & (F.col("bucket_start") - F.col("first") >= hours * HOUR))
    judged = judged.withColumn("usual_views", _median_with_zeros(F.col("past"), hours))
    return judged.where(F.col("views") > times * F.col("usual_views")).select("item_id", "bucket_start", "views", "usual_views")
