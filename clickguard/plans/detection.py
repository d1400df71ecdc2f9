"""Jobs that parse views and detect fast IP addresses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import detection, parse
from clickguard.operators.ordering import number_rows
from clickguard.plans.reference_sql import IP_HOURS, IP_SECONDS, IP_SPANS, PARSED_REVIEWS, PARSED_VIEWS
from clickguard.session import work_folder
from clickguard.sinks.blocklist import read_blocklist, seed_blocklist, upsert_blocklist
from clickguard.sources.tables import read_table

log = logging.getLogger(__name__)

# A streaming job that tolerates this much disorder would miss rows arriving later.
LATENESS_S = 25 * 3600


def parse_view_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed views with item id and event time typed; nothing dropped."""
    return parse.parse_views(read_table(spark, root, "view_log"))


def parse_review_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed reviews with item id, event time and stars typed; nothing dropped."""
    return parse.parse_reviews(read_table(spark, root, "review_log"))


def view_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed view with its UTC clock-hour bucket."""
    return parse.view_time_buckets(read_table(spark, root, "view_log"), 3600)


def ip_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views per IP address and second of event time."""
    return detection.ip_bucket_counts(read_table(spark, root, "view_log"), 1)


def suspicious_ips_per_second(spark: SparkSession, root: str) -> DataFrame:
    """IPs with more than five views in one second."""
    return detection.suspicious_ips(read_table(spark, root, "view_log"), 5, 1)


def suspicious_ips_hourly(spark: SparkSession, root: str) -> DataFrame:
    """IPs with more than five views in one UTC clock hour."""
    return detection.suspicious_ips_hourly(read_table(spark, root, "view_log"), 5)


def suspicious_ips_average(spark: SparkSession, root: str) -> DataFrame:
    """IPs averaging more than five views per second over their active span."""
    return detection.suspicious_ips_average(read_table(spark, root, "view_log"), 5)


def rank_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Every offending second of every IP, largest first, numbered from 1."""
    bursts = detection.offending_buckets(read_table(spark, root, "view_log"), 5, 1)
    ranked = number_rows(bursts, [F.desc("amount"), F.asc("ip"), F.asc("bucket_start")], "position")
    return ranked.select("position", "ip", "bucket_start", "amount")


def compare_detection_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which of the three rules flag each IP."""
    return detection.compare_detection_rules(read_table(spark, root, "view_log"), 5)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """IPs flagged by each rule at thresholds 1 to 20."""
    return detection.threshold_sweep(read_table(spark, root, "view_log"), range(1, 21))


def late_view_records(spark: SparkSession, root: str) -> DataFrame:
    """Views that arrived more than 25 hours after their event time."""
    # A NULL event time gives a NULL lag, which the lag test already drops.
    p = parse.parse_views(read_table(spark, root, "view_log"))
    micros = F.unix_micros("arrival_ts")
    arrival_s = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (
        p.withColumn("lag_s", arrival_s - F.col("epoch_s"))
        .where(F.col("lag_s") > LATENESS_S)
        .select("record_id", "ip", "epoch_s", "arrival_ts", "lag_s")
    )


def ip_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Browsing sessions of each address (30-minute gaps), to tell shoppers from scripted traffic."""
    return detection.ip_sessions(read_table(spark, root, "view_log"))


def detect_and_block(spark: SparkSession, views: DataFrame, store: str, threshold: int = 5) -> DataFrame:
    """Flag IPs by the per-second rule and add them to the blocklist store at ``store``.

    Returns the store after the job as ``ip, added``; a rerun adds nothing.
    """
    flagged = detection.suspicious_ips(views, threshold, 1).select("ip")
    added = upsert_blocklist(spark, flagged, store)
    log.info("blocklist store %s: %d addresses added", store, added.count())
    after = read_blocklist(spark, store).select("ip").distinct()
    marks = added.select("ip", F.lit(True).alias("added"))
    return after.join(marks, "ip", "left").select("ip", F.coalesce("added", F.lit(False)).alias("added"))


def detect_and_block_ips(spark: SparkSession, root: str) -> DataFrame:
    """Detect per-second bursts in the landed views and upsert the IPs into a copy of the stored blocklist."""
    store = f"{work_folder(spark, 'detect_and_block_ips')}/blocklist"
    seed_blocklist(read_table(spark, root, "ip_blocklist"), store)
    views = read_table(spark, root, "view_log")
    return detect_and_block(spark, views, store)


# Reference SQL of the jobs above, over the tables by name.

PARSE_VIEW_RECORDS_SQL = f"WITH {PARSED_VIEWS} SELECT * FROM parsed_views"

PARSE_REVIEW_RECORDS_SQL = f"WITH {PARSED_REVIEWS} SELECT * FROM parsed_reviews"

VIEW_TIME_BUCKETS_SQL = f"""WITH {PARSED_VIEWS}
SELECT record_id, ip, epoch_s, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS bucket_start FROM parsed_views"""

IP_BUCKET_COUNTS_SQL = f"WITH {PARSED_VIEWS}, {IP_SECONDS} SELECT * FROM ip_seconds"

SUSPICIOUS_IPS_PER_SECOND_SQL = f"""WITH {PARSED_VIEWS}, {IP_SECONDS}
SELECT ip, max(amount) AS peak_amount, count(*) FILTER (WHERE amount > 5) AS n_buckets
FROM ip_seconds GROUP BY ip HAVING count(*) FILTER (WHERE amount > 5) > 0"""

SUSPICIOUS_IPS_HOURLY_SQL = f"""WITH {PARSED_VIEWS}, {IP_HOURS}
SELECT ip, max(amount) AS peak_amount, count(*) FILTER (WHERE amount > 5) AS n_buckets
FROM ip_hours GROUP BY ip HAVING count(*) FILTER (WHERE amount > 5) > 0"""

SUSPICIOUS_IPS_AVERAGE_SQL = f"""WITH {PARSED_VIEWS}, {IP_SPANS}
SELECT ip, views, span_s, views / span_s AS rate FROM ip_spans WHERE views > 5 * span_s"""

RANK_BURSTS_SQL = f"""WITH {PARSED_VIEWS}, {IP_SECONDS}
SELECT row_number() OVER (ORDER BY amount DESC, ip, bucket_start) AS position, ip, bucket_start, amount
FROM ip_seconds WHERE amount > 5"""

_RULE_STATS = f"""{PARSED_VIEWS}, {IP_SECONDS}, {IP_HOURS}, {IP_SPANS},
stats AS (
  SELECT s.ip, s.views, s.span_s,
         (SELECT max(amount) FROM ip_seconds x WHERE x.ip = s.ip) AS peak_second,
         (SELECT max(amount) FROM ip_hours h WHERE h.ip = s.ip) AS peak_hour
  FROM ip_spans s)"""

COMPARE_DETECTION_RULES_SQL = f"""WITH {_RULE_STATS}
SELECT ip, peak_second > 5 AS per_second, peak_hour > 5 AS hourly, views > 5 * span_s AS average
FROM stats WHERE peak_second > 5 OR peak_hour > 5 OR views > 5 * span_s"""

THRESHOLD_SWEEP_SQL = f"""WITH {_RULE_STATS},
grid AS (SELECT CAST(t AS INTEGER) AS threshold, rule
         FROM range(1, 21) r(t), (VALUES ('per_second'), ('hourly'), ('average')) v(rule))
SELECT g.threshold, g.rule,
       count(s.ip) FILTER (WHERE (g.rule = 'per_second' AND s.peak_second > g.threshold)
                              OR (g.rule = 'hourly' AND s.peak_hour > g.threshold)
                              OR (g.rule = 'average' AND s.views > g.threshold * s.span_s)) AS flagged_ips
FROM grid g, stats s GROUP BY g.threshold, g.rule"""

LATE_VIEW_RECORDS_SQL = f"""WITH {PARSED_VIEWS}
SELECT record_id, ip, epoch_s, arrival_ts, floor(epoch_us(arrival_ts) / 1000000)::BIGINT - epoch_s AS lag_s
FROM parsed_views
WHERE epoch_s IS NOT NULL AND floor(epoch_us(arrival_ts) / 1000000)::BIGINT - epoch_s > 90000"""

DETECT_AND_BLOCK_IPS_SQL = f"""WITH {PARSED_VIEWS}, {IP_SECONDS},
flagged AS (SELECT DISTINCT ip FROM ip_seconds WHERE amount > 5),
stored AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL)
SELECT ip, false AS added FROM stored
UNION ALL
SELECT ip, true AS added FROM flagged WHERE ip NOT IN (SELECT ip FROM stored)"""

STREAM_SUSPICIOUS_IPS_SQL = f"""WITH {PARSED_VIEWS}, {IP_SECONDS}
SELECT DISTINCT ip FROM ip_seconds WHERE amount > 5"""

IP_SESSIONS_SQL = f"""WITH {PARSED_VIEWS}, {IP_SECONDS},
marked AS (
  SELECT *, CASE WHEN lag(bucket_start) OVER (PARTITION BY ip ORDER BY bucket_start) IS NULL
                   OR bucket_start - lag(bucket_start) OVER (PARTITION BY ip ORDER BY bucket_start) >= 1800
                 THEN 1 ELSE 0 END AS new_session
  FROM ip_seconds),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS session_no
  FROM marked)
SELECT ip, CAST(session_no AS BIGINT) AS session_no, min(bucket_start) AS session_start, max(bucket_start) AS session_end,
       max(bucket_start) - min(bucket_start) AS duration_s, CAST(sum(amount) AS BIGINT) AS views
FROM numbered GROUP BY ip, session_no"""
