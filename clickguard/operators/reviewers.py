"""Whether reviewers had looked at the item before: reviews without a view point to paid or scripted reviewers.

The view sought is the last one of the same address and item within a week before the review. No pairs of views and
reviews are made. Both logs are reduced to one row per address, item and second, and a running maximum over those
gives each reviewed second its last view. An address and item have at most as many rows in a task as a
week has seconds, however hot they are. The reduction is a plain aggregate, so a stream can keep it too.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.time import SECONDS_PER_DAY, bucket_start

WEEK_S = 7 * SECONDS_PER_DAY
PAIR = ["ip", "item_id"]
JUDGED = "ip is not null and item_id is not null and epoch_s is not null"


def activity(reviews: DataFrame, views: DataFrame, within_s: int = WEEK_S) -> DataFrame:
    """Seconds in which an address viewed or reviewed an item: ``ip, item_id, epoch_s, view_s, reviewed``.

    ``reviews`` and ``views`` are parsed, and both stored tables or both streams; repeated records change nothing. Time is cut into
    pieces of ``within_s`` seconds. A view also counts at the start of the next piece, which hands on the last view
    of each piece; a view further back is too old.
    """
    next_piece = bucket_start("epoch_s", within_s) + within_s
    viewed = views.where(JUDGED).select(
        *PAIR, F.explode(F.array("epoch_s", next_piece)).alias("second"), F.col("epoch_s").alias("view_s"), F.lit(False).alias("reviewed")
    )
    reviewed = reviews.where(JUDGED).select(*PAIR, F.col("epoch_s").alias("second"), F.lit(None).cast("bigint").alias("view_s"), F.lit(True))
    both = viewed.union(reviewed).withColumnRenamed("second", "epoch_s")
    return both.groupBy(*PAIR, "epoch_s").agg(F.max("view_s").alias("view_s"), F.max("reviewed").alias("reviewed"))


def mark_viewed(reviews: DataFrame, seconds: DataFrame, within_s: int = WEEK_S) -> DataFrame:
    """Each review with its last view: ``record_id, ip, item_id, epoch_s, last_view_s, viewed``.

    ``reviews`` are parsed, each record once; ``seconds`` come from :func:`activity`. ``viewed`` is NULL where address, item or
    time is, since such a review can't be judged.
    """
    so_far = Window.partitionBy(*PAIR, bucket_start("epoch_s", within_s)).orderBy("epoch_s")
    last = seconds.withColumn("last_view_s", F.max("view_s").over(so_far)).where("reviewed")
    last = last.select(*PAIR, "epoch_s", F.when(F.col("epoch_s") - F.col("last_view_s") <= within_s, F.col("last_view_s")).alias("last_view_s"))
    marked = reviews.select("record_id", *PAIR, "epoch_s").join(last, [*PAIR, "epoch_s"], "left")
    viewed = F.when(F.expr(JUDGED), F.col("last_view_s").isNotNull())
    return marked.select("record_id", *PAIR, "epoch_s", "last_view_s", viewed.alias("viewed"))
