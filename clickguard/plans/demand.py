"""Jobs about what shoppers want: next items, sudden demand, the view cube and samples for closer study."""

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators import catalog, cube, filtering, journeys, samples, surges
from clickguard.operators.dedupe import dedupe_records
from clickguard.operators.parse import parse_views
from clickguard.operators.reports import broadcast_if_small
from clickguard.plans.reference_sql import VALID_ITEMS, epoch_sql, item_id_sql
from clickguard.session import checkpoint_root, work_folder
from clickguard.sinks.files import replace_days
from clickguard.sinks.landing import arrival_date
from clickguard.sinks.versions import write_version
from clickguard.sources.tables import read_table


def _kept_once(spark: SparkSession, root: str) -> DataFrame:
    """Parsed views of addresses that aren't blocked, each record once."""
    kept = filtering.filter_blocked(read_table(spark, root, "view_log"), read_table(spark, root, "ip_blocklist"))
    return parse_views(dedupe_records(kept))


def viewed_next_items(spark: SparkSession, root: str) -> DataFrame:
    """The three items that shoppers most often turn to after each item, for suggestions on its page."""
    items = broadcast_if_small(catalog.valid_items(read_table(spark, root, "catalog_rows")).select("item_id"))
    views = _kept_once(spark, root).where("ip is not null and epoch_s is not null").join(items, "item_id", "left_semi")
    return journeys.next_items(journeys.item_steps(views))


def item_view_surges(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which an item drew far more views than is usual for it."""
    return surges.item_surges(_kept_once(spark, root))


def draw_view_sample(spark: SparkSession, root: str) -> DataFrame:
    """Twenty views of each device type and hour, for closer study and for estimates."""
    return samples.sample_views(parse_views(dedupe_records(read_table(spark, root, "view_log"))))


def update_view_cube(views: DataFrame, blocklist: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Add the arrival days that ``views`` hold to the cube at ``path`` and return the new report.

    Partial results are stored by arrival day, so earlier days' views aren't read again, late views correct their own event
    date, and a day that is run again replaces itself. ``views`` must hold whole arrival days.
    """
    spark = views.sparkSession
    checkpoint_root(spark)
    parts = cube.cube_parts(filtering.filter_blocked(views, blocklist), items).checkpoint()
    landed, found = ({r[0] for r in days.distinct().collect()} for days in (views.select(arrival_date()), parts.select("arrival_date")))
    replace_days(parts, f"{path}/parts", "arrival_date", landed - found)
    return write_version(cube.view_cube(spark.read.schema(parts.schema).parquet(f"{path}/parts")), f"{path}/report")


def build_view_cube(spark: SparkSession, root: str) -> DataFrame:
    """Views and viewers by day, category and device type with all subtotals, kept so that new days can be added."""
    items = catalog.valid_items(read_table(spark, root, "catalog_rows"))
    return update_view_cube(read_table(spark, root, "view_log"), read_table(spark, root, "ip_blocklist"), items, work_folder(spark, "build_view_cube"))


# Reference SQL of the jobs above, over the tables by name.
KEPT_ONCE = f"""once AS (
  SELECT record_id, any_value({item_id_sql('item_id')}) AS item_id, any_value({epoch_sql('date_timestamp')}) AS epoch_s, any_value(ip) AS ip
  FROM view_log WHERE ip NOT IN (SELECT ip FROM ip_blocklist) GROUP BY record_id)"""

VIEWED_NEXT_ITEMS_SQL = f"""WITH {VALID_ITEMS}, {KEPT_ONCE},
ordered AS (
  SELECT item_id, epoch_s, lead(item_id) OVER w AS next_item_id, lead(epoch_s) OVER w - epoch_s AS pause
  FROM once WHERE ip IS NOT NULL AND epoch_s IS NOT NULL AND item_id IN (SELECT item_id FROM valid_items)
  WINDOW w AS (PARTITION BY ip ORDER BY epoch_s, record_id)),
steps AS (SELECT item_id, next_item_id, count(*) AS steps FROM ordered WHERE item_id <> next_item_id AND pause < 1800 GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS INTEGER) AS rank, next_item_id, steps
FROM steps QUALIFY rank <= 3"""

ITEM_VIEW_SURGES_SQL = f"""WITH {KEPT_ONCE},
hourly AS (
  SELECT item_id, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS bucket_start, count(*) AS views
  FROM once WHERE item_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT * FROM hourly JOIN (SELECT item_id, min(bucket_start) AS first FROM hourly GROUP BY item_id) USING (item_id)
  WHERE views >= 10 AND bucket_start - first >= 168 * 3600),
usual AS (
  SELECT j.item_id, j.bucket_start, j.views, median(coalesce(h.views, 0)) AS usual_views
  FROM judged j CROSS JOIN range(1, 169) r(back)
  LEFT JOIN hourly h ON h.item_id = j.item_id AND h.bucket_start = j.bucket_start - 3600 * back GROUP BY ALL)
SELECT item_id, bucket_start, views, usual_views FROM usual WHERE views > 3 * usual_views"""
