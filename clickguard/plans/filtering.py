"""Jobs that remove traffic from blocked IP addresses."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.operators import filtering, networks
from clickguard.plans.reference_sql import PARSED_VIEWS
from clickguard.session import work_folder
from clickguard.sinks.files import append_json, overwrite_json, read_json
from clickguard.sinks.blocklist import read_blocklist
from clickguard.sources.tables import read_table, register_tables, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FilterReport:
    input_rows: int
    blocklist_rows: int
    kept_rows: int


def filter_and_write(events: DataFrame, blocklist: DataFrame, path: str, mode: str = "overwrite") -> FilterReport:
    """Filter ``events`` against ``blocklist`` and write the kept rows as JSON.

    Input and kept row counts are observed during the write itself, so the
    events are scanned once. A blocklist that holds a NULL keeps nothing; the
    input is then only counted.
    """
    size = filtering.blocklist_size(blocklist)
    if size.null_rows:
        (overwrite_json if mode == "overwrite" else append_json)(events.limit(0), path)
        return FilterReport(events.count(), size.rows, 0)
    seen_in, seen_out = Observation("filter_input"), Observation("filter_kept")
    counted = events.observe(seen_in, F.count(F.lit(1)).alias("rows"))
    kept = filtering.filter_blocked(counted, blocklist, size=size).observe(seen_out, F.count(F.lit(1)).alias("rows"))
    if mode == "overwrite":
        overwrite_json(kept, path)
    else:
        append_json(kept, path)
    report = FilterReport(int(seen_in.get["rows"]), size.rows, int(seen_out.get["rows"]))
    log.info("filtered %s: %s", path, report)
    return report


def _filter_job(spark: SparkSession, root: str, table: str, schema, job: str) -> DataFrame:
    register_tables(spark, root, table, "ip_blocklist")
    out = f"{work_folder(spark, job)}/filtered"
    filter_and_write(spark.table(table), spark.table("ip_blocklist"), out)
    return read_json(spark, out, schema)


def filter_blocked_views(spark: SparkSession, root: str) -> DataFrame:
    """Remove every view of a blocked IP and overwrite the filtered views folder."""
    return _filter_job(spark, root, "view_log", schemas.VIEW_WIRE, "filter_blocked_views")


def filter_blocked_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Remove every review of a blocked IP and overwrite the filtered reviews folder."""
    return _filter_job(spark, root, "review_log", schemas.REVIEW_WIRE, "filter_blocked_reviews")


def append_filtered_views(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Append the filtered views to one folder on each of ``runs`` runs; earlier files stay."""
    register_tables(spark, root, "view_log", "ip_blocklist")
    out = f"{work_folder(spark, 'append_filtered_views')}/filtered"
    for _ in range(runs):
        filter_and_write(spark.table("view_log"), spark.table("ip_blocklist"), out, mode="append")
    return read_json(spark, out, schemas.VIEW_WIRE)


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows into and out of the view filter, as one row."""
    return filtering.filter_audit(read_table(spark, root, "view_log"), read_table(spark, root, "ip_blocklist"))


def blocked_ip_impact(spark: SparkSession, root: str) -> DataFrame:
    """Views and reviews removed because of each blocked address."""
    return filtering.blocked_ip_impact(
        read_table(spark, root, "view_log"),
        read_table(spark, root, "review_log"),
        read_table(spark, root, "ip_blocklist"),
    )


def current_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """The stored blocklist as a set of addresses with the time each was first stored; a missing one is empty."""
    return filtering.current_blocklist(read_blocklist(spark, table_path(root, "ip_blocklist")))


def stale_blocklist_entries(spark: SparkSession, root: str) -> DataFrame:
    """Stored addresses with no traffic left in the view or review logs."""
    return filtering.stale_blocklist_entries(
        read_table(spark, root, "ip_blocklist"), read_table(spark, root, "view_log"), read_table(spark, root, "review_log")
    )


def blocked_traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Share of each UTC hour's views that comes from blocked addresses."""
    return filtering.blocked_traffic_by_hour(read_table(spark, root, "view_log"), read_table(spark, root, "ip_blocklist"))


def blocked_networks(spark: SparkSession, root: str) -> DataFrame:
    """Address ranges in which most active addresses are blocked, with the traffic they still send."""
    return networks.blocked_networks(read_table(spark, root, "view_log"), read_table(spark, root, "ip_blocklist"))


# Reference SQL of the jobs above, over the tables by name.
FILTER_BLOCKED_VIEWS_SQL = "SELECT * FROM view_log WHERE ip NOT IN (SELECT ip FROM ip_blocklist)"

FILTER_BLOCKED_REVIEWS_SQL = "SELECT * FROM review_log WHERE ip NOT IN (SELECT ip FROM ip_blocklist)"

APPEND_FILTERED_VIEWS_SQL = f"{FILTER_BLOCKED_VIEWS_SQL} UNION ALL {FILTER_BLOCKED_VIEWS_SQL}"

FILTER_AUDIT_SQL = f"""SELECT (SELECT count(*) FROM view_log) AS input_rows,
       (SELECT count(*) FROM ip_blocklist) AS blocklist_rows,
       (SELECT count(*) FROM ({FILTER_BLOCKED_VIEWS_SQL})) AS kept_rows"""

BLOCKED_IP_IMPACT_SQL = """SELECT b.ip,
       (SELECT count(*) FROM view_log v WHERE v.ip = b.ip) AS views_removed,
       (SELECT count(*) FROM review_log r WHERE r.ip = b.ip) AS reviews_removed
FROM (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL) b"""

CURRENT_BLOCKLIST_SQL = "SELECT ip, min(listed_at) AS first_listed FROM ip_blocklist WHERE ip IS NOT NULL GROUP BY ip"

STALE_BLOCKLIST_ENTRIES_SQL = """SELECT ip, min(listed_at) AS first_listed FROM ip_blocklist
WHERE ip IS NOT NULL
  AND ip NOT IN (SELECT ip FROM view_log WHERE ip IS NOT NULL)
  AND ip NOT IN (SELECT ip FROM review_log WHERE ip IS NOT NULL)
GROUP BY ip"""

BLOCKED_TRAFFIC_BY_HOUR_SQL = f"""WITH {PARSED_VIEWS},
listed AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
h AS (SELECT v.ip, v.epoch_s - ((v.epoch_s % 3600) + 3600) % 3600 AS hour, l.ip IS NOT NULL AS blocked
      FROM parsed_views v LEFT JOIN listed l ON v.ip = l.ip WHERE v.epoch_s IS NOT NULL)
SELECT to_timestamp(hour) AS hour_start, count(*) AS views, count(*) FILTER (WHERE blocked) AS blocked_views,
       count(*) FILTER (WHERE blocked) / count(*) AS blocked_share
FROM h GROUP BY hour"""

_PART = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
BLOCKED_NETWORKS_SQL = f"""WITH active AS (
  SELECT ip, count(*) AS views, ip IN (SELECT ip FROM ip_blocklist WHERE ip IS NOT NULL) AS blocked,
         list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS address
  FROM view_log WHERE regexp_full_match(ip, '{_PART}([.]{_PART}){{3}}') GROUP BY ip),
networks AS (
  SELECT bits, address // (1 << (32 - bits)) AS net, count(*) AS active_ips, count(*) FILTER (WHERE blocked) AS blocked_ips,
         CAST(coalesce(sum(views) FILTER (WHERE NOT blocked), 0) AS BIGINT) AS views_left
  FROM active, range(16, 29) r(bits) GROUP BY ALL HAVING count(*) >= 4 AND 2 * blocked_ips > active_ips),
largest AS (
  SELECT *, net * (1 << (32 - bits)) AS lowest FROM networks n
  WHERE NOT EXISTS (SELECT 1 FROM networks m WHERE m.bits < n.bits AND m.net = n.net // (1 << (n.bits - m.bits))))
SELECT (lowest // 16777216) || '.' || (lowest // 65536 % 256) || '.' || (lowest // 256 % 256) || '.' || (lowest % 256) || '/' || bits AS network,
       active_ips, blocked_ips, views_left
FROM largest"""
