"""Replay of the scheduled detection and filter jobs over the days that have landed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators.replay import first_blocked_days, mark_kept
from clickguard.plans.reference_sql import PARSED_VIEWS
from clickguard.session import checkpoint_root, work_folder
from clickguard.sinks.files import replace_days, try_read
from clickguard.sinks.landing import arrival_date
from clickguard.sources.tables import read_table

DAYS = "arrival_date date, views_in bigint, reviews_in bigint, new_ips bigint, blocklist_size bigint, views_kept bigint, reviews_kept bigint"
STORED = "ip string, blocked_on date"


def backfill(spark: SparkSession, views: DataFrame, reviews: DataFrame, out: str, since: dt.date | None = None, threshold: int = 5) -> DataFrame:
    """Run every landed day as the daily job would have, from an empty blocklist; one row per day.

    All days are worked on together: an address's first offending day tells from when on its traffic
    goes. Under ``out`` the kept ``views`` and ``reviews`` and the additions to the ``blocklist`` lie in a folder
    per day. With ``since``, only that day and later ones are run again, on the blocklist that earlier days have left;
    their folders are replaced, so running a day twice changes nothing.
    """
    stored = try_read(spark, f"{out}/blocklist", schema=STORED) if since else None
    earlier = spark.createDataFrame([], STORED) if stored is None else stored.where(F.col("blocked_on") < F.lit(since))
    if since:
        views, reviews = (log.where(arrival_date() >= F.lit(since)) for log in (views, reviews))
    # The additions are fixed before anything is written, since the store changes meanwhile.
    checkpoint_root(spark)
    added = first_blocked_days(views, threshold).join(earlier, "ip", "left_anti").checkpoint()
    blocked = earlier.select("ip", "blocked_on").union(added)

    marked = {"views": mark_kept(views, blocked), "reviews": mark_kept(reviews, blocked)}
    counts = {
        name: {r["arrival_date"]: (r["n"], r["kept"]) for r in rows.groupBy("arrival_date").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept")).collect()}
        for name, rows in marked.items()
    }
    new = {r["blocked_on"]: r["count"] for r in added.groupBy("blocked_on").count().collect()}
    days = sorted({day for found in counts.values() for day in found})
    for name, rows in marked.items():
        empty = [day for day in days if counts[name].get(day, (0, 0))[1] == 0]
        replace_days(rows.where("kept").drop("kept"), f"{out}/{name}", "arrival_date", empty)
    size = earlier.count()
    replace_days(added, f"{out}/blocklist", "blocked_on", [day for day in days if day not in new])

    report = []
    for day in days:
        (views_in, views_kept), (reviews_in, reviews_kept) = (counts[name].get(day, (0, 0)) for name in ("views", "reviews"))
        size += new.get(day, 0)
        report.append((day, views_in, reviews_in, new.get(day, 0), size, views_kept, reviews_kept))
    return spark.createDataFrame(report, DAYS)


def backfill_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """What each landed day would have added to the blocklist and let through, had the daily job run from the start."""
    return backfill(spark, read_table(spark, root, "view_log"), read_table(spark, root, "review_log"), work_folder(spark, "backfill_daily_runs"))


# Reference SQL of the job above, over the tables by name.
_DAY = "CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE)"


def _counts_sql(log: str, name: str) -> str:
    kept = "CASE WHEN l.ip IS NULL THEN coalesce(day < (SELECT min(blocked_on) FROM blocked), true) ELSE coalesce(day < blocked_on, true) END"
    return f"""{name}_days AS (
  SELECT day, count(*) AS n, count(*) FILTER (WHERE {kept}) AS kept
  FROM (SELECT ip, {_DAY} AS day FROM {log}) l LEFT JOIN blocked b ON l.ip = b.ip GROUP BY day)"""


BACKFILL_DAILY_RUNS_SQL = f"""WITH {PARSED_VIEWS},
bursts AS (SELECT ip, {_DAY} AS day, epoch_s FROM parsed_views WHERE ip IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL HAVING count(*) > 5),
blocked AS (SELECT ip, min(day) AS blocked_on FROM bursts GROUP BY ip),
{_counts_sql('view_log', 'view')},
{_counts_sql('review_log', 'review')}
SELECT day AS arrival_date, coalesce(v.n, 0) AS views_in, coalesce(r.n, 0) AS reviews_in,
       (SELECT count(*) FROM blocked WHERE blocked_on = day) AS new_ips, (SELECT count(*) FROM blocked WHERE blocked_on <= day) AS blocklist_size,
       coalesce(v.kept, 0) AS views_kept, coalesce(r.kept, 0) AS reviews_kept
FROM view_days v FULL JOIN review_days r USING (day)"""
