"""Removal of traffic from blocked IP addresses.

The filter drops *every* row of a listed address, not only its bursts, and
follows SQL ``NOT IN``: a row with a NULL ``ip`` is removed whenever the
blocklist is non-empty, and if the blocklist itself held a NULL nothing would be
kept. ``nulls="keep"`` gives a plain anti join instead.

Spark plans ``NOT IN`` as a null-aware anti join that always broadcasts the
blocklist. Here the blocklist is sized first (one small aggregate): up to
``broadcast_bytes`` in memory it is broadcast; beyond that the join is
a shuffled anti join on ``ip``, where adaptive execution splits the partition of
a hot address.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest blocklist, in bytes of memory, sent whole to every executor.
BROADCAST_BYTES = 128 << 20
# Memory of a row of a broadcast table besides its text.
ROW_BYTES = 64


@dataclass(frozen=True)
class BlocklistSize:
    rows: int
    null_rows: int
    bytes: int


def blocklist_size(blocklist: DataFrame) -> BlocklistSize:
    """Row count, NULL count and size in memory of a blocklist, from one aggregate."""
    row = blocklist.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ip").isNull()).alias("nulls"), F.sum(F.octet_length("ip")).alias("text")
    ).first()
    return BlocklistSize(row["n"], row["nulls"], (row["text"] or 0) + ROW_BYTES * row["n"])


def filter_blocked(
    events: DataFrame,
    blocklist: DataFrame,
    nulls: str = "not_in",
    broadcast_bytes: int = BROADCAST_BYTES,
    size: BlocklistSize | None = None,
) -> DataFrame:
    """Rows of ``events`` whose ``ip`` is not in ``blocklist``; columns and repeats unchanged."""
    if nulls not in ("not_in", "keep"):
        raise ValueError("nulls must be 'not_in' or 'keep'")
    size = size or blocklist_size(blocklist)
    if size.rows == 0:
        return events
    if nulls == "not_in" and size.null_rows > 0:
        return events.where(F.lit(False))
    keys = blocklist.select("ip").where(F.col("ip").isNotNull())
    if size.bytes <= broadcast_bytes:
        keys = F.broadcast(keys)
    # Beyond the broadcast limit both sides are shuffled on ip as they are (a
    # repeated key does not change an anti join), which is the shape adaptive
    # execution needs to split a hot address's partition into several tasks.
    kept = events.join(keys, "ip", "left_anti").select(*events.columns)
    if nulls == "not_in":
        kept = kept.where(F.col("ip").isNotNull())
    return kept


# The same filter as a SQL NOT IN subquery, for comparison in tests.
NOT_IN_SQL = "SELECT * FROM {events} WHERE ip NOT IN (SELECT ip FROM {blocklist})"


def filter_audit(events: DataFrame, blocklist: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row: ``input_rows, blocklist_rows, kept_rows`` of the view filter.

    The events are scanned once. A blocklist small enough to broadcast flags
    them as they are read, and one global aggregate sums both totals; otherwise they are
    counted per address first. The blocklist row count comes from the size
    check the filter makes anyway.
    """
    size = blocklist_size(blocklist)
    if size.bytes <= broadcast_bytes:
        per_ip = events.select("ip", F.lit(1).alias("_n"))
    else:
        per_ip = events.groupBy("ip").agg(F.count(F.lit(1)).alias("_n"))
    if size.rows == 0:
        kept = F.lit(True)
    elif size.null_rows > 0:
        kept = F.lit(False)
    else:
        listed = blocklist.select("ip").where(F.col("ip").isNotNull()).distinct().withColumn("_listed", F.lit(True))
        listed = F.broadcast(listed) if size.bytes <= broadcast_bytes else listed
        per_ip = per_ip.join(listed, "ip", "left")
        kept = F.col("_listed").isNull() & F.col("ip").isNotNull()
    return per_ip.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.lit(size.rows).cast("bigint").alias("blocklist_rows"),
        F.coalesce(F.sum(F.when(kept, F.col("_n")).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("kept_rows"),
    )


def blocked_ip_impact(views: DataFrame, reviews: DataFrame, blocklist: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per distinct blocked address: ``ip, views_removed, reviews_removed``.

    With a blocklist small enough to broadcast, traffic is cut to listed
    addresses map-side first and then counted. Otherwise it is counted per
    address first (partial aggregation absorbs a hot address) and the counts,
    one row per address, are joined to the blocklist. The final joins see one
    row per address.
    """
    ips = blocklist.select("ip").where(F.col("ip").isNotNull()).distinct()
    size = blocklist_size(blocklist)
    small = size.bytes <= broadcast_bytes

    def removed(events: DataFrame, name: str) -> DataFrame:
        rows = events.select("ip").where(F.col("ip").isNotNull())
        if small:
            rows = rows.join(F.broadcast(ips), "ip", "left_semi")
        counts = rows.groupBy("ip").agg(F.count(F.lit(1)).alias(name))
        return counts if small else counts.join(ips, "ip", "left_semi")

    v = removed(views, "views_removed")
    r = removed(reviews, "reviews_removed")
    return (
        ips.join(v, "ip", "left")
        .join(r, "ip", "left")
        .select(
            "ip",
            F.coalesce("views_removed", F.lit(0)).cast("bigint").alias("views_removed"),
            F.coalesce("reviews_removed", F.lit(0)).cast("bigint").alias("reviews_removed"),
        )
    )


def current_blocklist(blocklist: DataFrame) -> DataFrame:
    """The stored blocklist as a set: ``ip, first_listed``."""
    return (
        blocklist.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.min("listed_at").alias("first_listed"))
    )


def stale_blocklist_entries(
    blocklist: DataFrame, views: DataFrame, reviews: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Stored addresses with no view and no review left in the logs: ``ip, first_listed``.

    Candidates for expiry from the store. With a blocklist small enough to
    broadcast, the logs are first cut to listed addresses map-side, so only
    those are de-duplicated; otherwise the logs' distinct addresses are
    computed with partial aggregation. Either way the final anti join sees
    one row per address.
    """
    stored = current_blocklist(blocklist)
    traffic = views.select("ip").union(reviews.select("ip")).where(F.col("ip").isNotNull())
    if blocklist_size(blocklist).bytes <= broadcast_bytes:
        traffic = traffic.join(F.broadcast(stored.select("ip")), "ip", "left_semi")
    return stored.join(traffic.distinct(), "ip", "left_anti")


def blocked_traffic_by_hour(views: DataFrame, blocklist: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per UTC event hour: ``hour_start, views, blocked_views, blocked_share``.

    A view counts as blocked when its address is listed (exact text). A blocklist
    small enough to broadcast flags views as they are read; otherwise they are
    counted per (address, hour) first, so a hot address is at most one row per
    hour in the join. Views with no parsable time are left out.
    """
    from clickguard.functions.parsing import parse_epoch_s
    from clickguard.functions.time import bucket_start
    from clickguard.operators.detection import known_groups

    size = blocklist_size(blocklist)
    listed = blocklist.select("ip").where(F.col("ip").isNotNull()).distinct().withColumn("_listed", F.lit(True))
    listed = F.broadcast(listed) if size.bytes <= broadcast_bytes else listed
    hours = views.select("ip", bucket_start(parse_epoch_s("date_timestamp"), 3600).alias("hour"))
    if size.bytes <= broadcast_bytes:
        hours = hours.withColumn("n", F.lit(1))
    else:
        hours = hours.groupBy("ip", "hour").agg(F.count(F.lit(1)).alias("n"))
    flagged = hours.join(listed, "ip", "left")
    counts = flagged.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.sum(F.when(F.col("_listed"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("blocked_views"),
    ).where(known_groups("hour", "views"))
    return counts.select(
        F.timestamp_seconds("hour").alias("hour_start"),
        "views",
        "blocked_views",
        (F.col("blocked_views") / F.col("views")).alias("blocked_share"),
    )
