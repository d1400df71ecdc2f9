"""A filter that depends on time: what a blocklist that grows day by day would have let through."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.operators.detection import DEFAULT_THRESHOLD, known_groups
from clickguard.operators.filtering import BROADCAST_BYTES, blocklist_size
from clickguard.operators.parse import parse_views
from clickguard.sinks.landing import arrival_date


def first_blocked_days(views: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``ip, blocked_on``: the first arrival date on which an address had more than ``threshold`` views in one second.

    Only views that arrived on the same day are counted together, as a job that runs once a day sees them.
    """
    rows = parse_views(views).where(F.col("ip").isNotNull())
    seconds = rows.groupBy("ip", arrival_date().alias("day"), "epoch_s").agg(F.count(F.lit(1)).alias("amount"))
    over = seconds.where((F.col("amount") > threshold) & known_groups("epoch_s", "amount"))
    return over.groupBy("ip").agg(F.min("day").alias("blocked_on"))


def mark_kept(events: DataFrame, blocked: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add ``arrival_date`` and ``kept``, whether the blocklist as it stood on that date lets a row through.

    ``blocked`` has one row per address (``ip, blocked_on``). An address is blocked from that day on, the whole day included. Rows
    without an address are kept until the first one is blocked.
    """
    first = blocked.agg(F.min("blocked_on")).first()[0]
    events = events.withColumn("arrival_date", arrival_date())
    if first is None:
        return events.withColumn("kept", F.lit(True))
    side = F.broadcast(blocked) if blocklist_size(blocked).bytes <= broadcast_bytes else blocked
    known = F.coalesce(F.col("arrival_date") < F.col("blocked_on"), F.lit(True))
    kept = F.when(F.col("ip").isNull(), F.col("arrival_date") < F.lit(first)).otherwise(known)
    return events.join(side, "ip", "left").select(*events.columns, kept.alias("kept"))
