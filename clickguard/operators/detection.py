"""Detection of IP addresses that view items too fast.

Three rules, all with a strict ``>`` so that exactly the threshold is clean:

* per second (default): some one-second bucket holds more than ``threshold`` views;
* hourly: some UTC clock hour holds more than ``threshold`` views;
* average: ``views > threshold * span_s`` with ``span_s`` the IP's own
  first-to-last span in seconds, plus one.

Counting starts with a ``groupBy(ip, second)`` whose partial aggregation
collapses each address's rows inside every input partition before the shuffle,
so a hot address (a carrier NAT, a bot) costs one row per second per partition.
Coarser keys are then rolled up from those counts rather than from the events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.time import bucket_start
from clickguard.operators.parse import parse_views

DEFAULT_THRESHOLD = 5
RULES = ("per_second", "hourly", "average")


def known_groups(key: str, count: str):
    """Keep aggregated groups whose ``key`` is not NULL.

    Written against the group's count so the optimizer keeps it above the
    aggregate: a plain NULL test on a grouping key would be pushed below it and
    re-evaluate the key's parse for every input row.
    """
    return F.when(F.col(key).isNotNull(), F.col(count)) > 0


def ip_bucket_counts(views: DataFrame, seconds: int = 1) -> DataFrame:
    """Views per IP and bucket: ``ip, bucket_start, amount``.

    Rows with a NULL time are grouped like any other and dropped after the
    aggregate (see :func:`known_groups`), so the time is parsed once per row.
    """
    p = parse_views(views).where(F.col("ip").isNotNull())
    counts = p.groupBy("ip", bucket_start("epoch_s", seconds).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("amount")
    )
    return counts.where(known_groups("bucket_start", "amount"))


def offending_ips(bucket_counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """IPs with a bucket above ``threshold``: ``ip, peak_amount, n_buckets``."""
    over = bucket_counts.where(F.col("amount") > threshold)
    return over.groupBy("ip").agg(F.max("amount").alias("peak_amount"), F.count(F.lit(1)).alias("n_buckets"))


def suspicious_ips(views: DataFrame, threshold: int = DEFAULT_THRESHOLD, seconds: int = 1) -> DataFrame:
    """Default rule: IPs with more than ``threshold`` views in one ``seconds``-wide bucket."""
    return offending_ips(ip_bucket_counts(views, seconds), threshold)


def suspicious_ips_hourly(views: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """IPs with more than ``threshold`` views in some UTC clock hour."""
    return suspicious_ips(views, threshold, seconds=3600)


def ip_activity(views: DataFrame) -> DataFrame:
    """Per IP: ``views``, ``span_s`` (last minus first second, plus one)."""
    p = parse_views(views).where(F.col("ip").isNotNull())
    per_ip = p.groupBy("ip").agg(
        F.count("epoch_s").alias("views"), (F.max("epoch_s") - F.min("epoch_s") + F.lit(1)).alias("span_s")
    )
    return per_ip.where(F.col("views") > 0)


def suspicious_ips_average(views: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """IPs averaging more than ``threshold`` views per second over their span: ``ip, views, span_s, rate``."""
    a = ip_activity(views)
    return a.where(F.col("views") > F.lit(threshold) * F.col("span_s")).select(
        "ip", "views", "span_s", (F.col("views") / F.col("span_s")).alias("rate")
    )


def ip_rule_stats(views: DataFrame) -> DataFrame:
    """Per IP, everything the three rules need, from one scan of the views.

    ``peak_second`` and ``peak_hour`` are the largest per-second and per-hour
    counts, ``views`` and ``span_s`` as in :func:`ip_activity`. The per-second
    counts are rolled up to hours and then to IPs, so each shuffle moves
    already-aggregated rows.
    """
    per_second = ip_bucket_counts(views, 1)
    per_hour = per_second.groupBy("ip", bucket_start("bucket_start", 3600).alias("hour")).agg(
        F.sum("amount").alias("amount"),
        F.max("amount").alias("peak_second"),
        F.min("bucket_start").alias("first_s"),
        F.max("bucket_start").alias("last_s"),
    )
    return per_hour.groupBy("ip").agg(
        F.max("peak_second").alias("peak_second"),
        F.max("amount").alias("peak_hour"),
        F.sum("amount").cast("bigint").alias("views"),
        (F.max("last_s") - F.min("first_s") + F.lit(1)).alias("span_s"),
    )


def rule_flags(stats: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> dict:
    """Boolean flag column per rule over :func:`ip_rule_stats` rows."""
    return {
        "per_second": F.col("peak_second") > F.lit(threshold),
        "hourly": F.col("peak_hour") > F.lit(threshold),
        "average": F.col("views") > F.lit(threshold) * F.col("span_s"),
    }


def compare_detection_rules(views: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per IP flagged by any rule, which rules flag it: ``ip, per_second, hourly, average``."""
    stats = ip_rule_stats(views)
    flags = rule_flags(stats, threshold)
    any_rule = flags["per_second"] | flags["hourly"] | flags["average"]
    return stats.where(any_rule).select("ip", *[flag.alias(name) for name, flag in flags.items()])


def threshold_sweep(views: DataFrame, thresholds=range(1, 21)) -> DataFrame:
    """Number of IPs each rule flags at each threshold: ``threshold, rule, flagged_ips``.

    One global aggregate computes every (threshold, rule) count from the per-IP
    statistics; the single result row is then unpivoted.
    """
    stats = ip_rule_stats(views)
    thresholds = list(thresholds)
    aggs = []
    for t in thresholds:
        for rule, flag in rule_flags(stats, t).items():
            aggs.append(F.count_if(flag).alias(f"{rule}_{t}"))
    wide = stats.agg(*aggs)
    pairs = ", ".join(f"{t}, '{rule}', `{rule}_{t}`" for t in thresholds for rule in RULES)
    return wide.selectExpr(f"stack({len(thresholds) * len(RULES)}, {pairs}) AS (threshold, rule, flagged_ips)").select(
        F.col("threshold").cast("int"), "rule", F.col("flagged_ips").cast("bigint")
    )


def offending_buckets(views: DataFrame, threshold: int = DEFAULT_THRESHOLD, seconds: int = 1) -> DataFrame:
    """Every (ip, bucket) above the threshold: ``ip, bucket_start, amount``."""
    return ip_bucket_counts(views, seconds).where(F.col("amount") > threshold)


# A pause of this many seconds or more between two views of an address starts a new session.
SESSION_GAP_S = 1800


def ip_sessions(views: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Browsing sessions per address: ``ip, session_no, session_start, session_end, duration_s, views``.

    Views are first counted per (address, second). After that step an address
    has at most one row per second of its active span (about 2.6 million a
    month), however many views it sends, so the per-address window that finds
    the gaps is bounded by time rather than by traffic, also for a carrier
    address holding a large share of all views. A view starts a new session
    when the previous view of the same address is ``gap_s`` seconds or more
    earlier; ``session_no`` counts sessions from 1 in time order.
    """
    per_second = ip_bucket_counts(views, 1)
    w = Window.partitionBy("ip").orderBy("bucket_start")
    gap = F.col("bucket_start") - F.lag("bucket_start").over(w)
    starts = per_second.withColumn("_new", F.when(gap.isNull() | (gap >= gap_s), 1).otherwise(0))
    numbered = starts.withColumn(
        "session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint")
    )
    return numbered.groupBy("ip", "session_no").agg(
        F.min("bucket_start").alias("session_start"),
        F.max("bucket_start").alias("session_end"),
        (F.max("bucket_start") - F.min("bucket_start")).alias("duration_s"),
        F.sum("amount").cast("bigint").alias("views"),
    )
