"""Jobs over raw log lines and landed files: TSV reading and writing, layouts, registration."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard import schemas
from clickguard.functions.parsing import epoch_s_sql, item_id_sql
from clickguard.operators.parse import PARSED_VIEW_COLUMNS, parse_views
from clickguard.plans.reference_sql import PARSED_VIEWS
from clickguard.session import work_folder
from clickguard.sinks.files import HOUR_PARTS, write_hourly, write_tsv_log
from clickguard.sources.events import create_external_table, read_arrival_range
from clickguard.sources.logs import read_tsv_files, read_tsv_lines, tsv_to_json
from clickguard.sources.tables import read_table


def read_tsv_logs(spark: SparkSession, root: str) -> DataFrame:
    """Raw view log lines as positional fields, malformed lines flagged."""
    return read_tsv_lines(read_table(spark, root, "log_lines"), "views")


def convert_tsv_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Raw review log lines as the shipper's JSON objects."""
    return tsv_to_json(read_table(spark, root, "log_lines"), "reviews")


def read_review_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read review TSV files back: header skipped, every field a string, empty fields as ''."""
    rows = read_tsv_files(spark, path, "reviews")
    return rows.select(*[F.coalesce(F.col(f), F.lit("")).alias(h) for f, h in zip(schemas.REVIEW_FIELDS, schemas.REVIEW_TSV_HEADER)])


def write_review_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Write the reviews as the generator's unquoted TSV log files and read them back."""
    path = f"{work_folder(spark, 'write_review_tsv')}/reviews_tsv"
    write_tsv_log(read_table(spark, root, "review_log"), path, "reviews")
    return read_review_tsv(spark, path)


def hourly_view_schema() -> T.StructType:
    fields = [
        T.StructField("record_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("ip", T.StringType()),
    ]
    return T.StructType(fields + [T.StructField(p, T.IntegerType()) for p in HOUR_PARTS])


def partition_views_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Lay parsed views out by UTC event hour and read the layout back."""
    path = f"{work_folder(spark, 'partition_views_by_hour')}/views_by_hour"
    write_hourly(parse_views(read_table(spark, root, "view_log")), path)
    return spark.read.schema(hourly_view_schema()).parquet(path).select(*PARSED_VIEW_COLUMNS, *HOUR_PARTS)


# The arrival window the monthly jobs read.
NOVEMBER_2026 = (dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc))


def read_arrival_window(spark: SparkSession, landed_root: str, start: dt.datetime = NOVEMBER_2026[0], end: dt.datetime = NOVEMBER_2026[1]) -> DataFrame:
    """Landed views that arrived in ``[start, end)``, reading only those arrival-hour folders."""
    return read_arrival_range(spark, landed_root, "views", start, end)


def register_landed_views(spark: SparkSession, landed_root: str, name: str = "landed_views") -> DataFrame:
    """Name the landed view files as a typed table, in place.

    Three names are made over ``landed_root``, none copying a file:

    * ``<name>_files``, an external JSON table of the landed strings (the
      catalog caches its file listing, so other readers see new files after
      ``REFRESH TABLE``);
    * ``<name>``, a lasting view typing the records as the parsed views. It reads the
      folder as text and decodes each line with a declared schema, so there is
      no inference pass, and the folder is listed again on every query: files
      landed later appear without re-creating or refreshing anything;
    * ``<name>_by_hour``, the same with the folders' ``year, month, day, hour`` of
      arrival. A query that asks for some of them reads only their folders.
    """
    files = f"{name}_files"
    schema = T.StructType(list(schemas.VIEW_WIRE.fields) + [T.StructField(p, T.IntegerType()) for p in HOUR_PARTS])
    create_external_table(
        spark, files, landed_root, schema, "json", {"timestampFormat": schemas.JSON_TIMESTAMP_FORMAT}
    )
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.VIEW_WIRE.fields)
    ts_format = schemas.JSON_TIMESTAMP_FORMAT.replace("'", "\\'")
    path = landed_root.replace("`", "``")
    hours = ", ".join(HOUR_PARTS)
    spark.sql(
        f"""CREATE OR REPLACE VIEW {name}_by_hour AS
        SELECT record_id, arrival_ts, {item_id_sql('item_id')} AS item_id, {epoch_s_sql('date_timestamp')} AS epoch_s,
               device_type, ip, {hours}
        FROM (SELECT r.*, {hours} FROM (SELECT from_json(value, '{ddl}', map('timestampFormat', '{ts_format}')) AS r, {hours}
                                        FROM text.`{path}` WHERE value <> ''))"""
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(PARSED_VIEW_COLUMNS)} FROM {name}_by_hour")
    return spark.table(name)


# Reference SQL of the jobs above, over the tables by name.
def _data_lines_sql(mark: str) -> str:
    return f"""d AS (
  SELECT file_name, line_no, text, string_split(text, chr(9)) AS parts
  FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM log_lines
        WHERE contains(file_name, '{mark}') AND line_no <> 1)
  WHERE text <> '')"""


READ_TSV_LOGS_SQL = f"""WITH {_data_lines_sql('/views/')}
SELECT file_name, line_no,
       CASE WHEN len(parts) = 4 THEN nullif(parts[1], '') END AS item_id,
       CASE WHEN len(parts) = 4 THEN nullif(parts[2], '') END AS timestamp,
       CASE WHEN len(parts) = 4 THEN nullif(parts[3], '') END AS device_type,
       CASE WHEN len(parts) = 4 THEN nullif(parts[4], '') END AS ip,
       CASE WHEN len(parts) <> 4 THEN text END AS corrupt_record
FROM d"""

_REVIEW_KEYS = ["item_id", "date_timestamp", "device_type", "ip", "review_title", "review_text", "stars"]

CONVERT_TSV_TO_JSON_SQL = f"""WITH {_data_lines_sql('/reviews/')}
SELECT file_name, line_no,
       '{{' || array_to_string(list_filter([{', '.join(f"CASE WHEN parts[{i + 1}] <> '' THEN '" + '"' + k + '"' + f":' || to_json(parts[{i + 1}]) END" for i, k in enumerate(_REVIEW_KEYS))}], lambda x: x IS NOT NULL), ',') || '}}' AS json
FROM d WHERE len(parts) = 7"""

LAND_VIEW_STREAM_SQL = f"""WITH {_data_lines_sql('/views/')}
SELECT file_name, line_no, nullif(parts[1], '') AS item_id, nullif(parts[2], '') AS date_timestamp,
       nullif(parts[3], '') AS device_type, nullif(parts[4], '') AS ip
FROM d WHERE len(parts) = 4"""

LAND_REVIEW_STREAM_SQL = f"""WITH {_data_lines_sql('/reviews/')}
SELECT file_name, line_no, {', '.join(f"nullif(parts[{i + 1}], '') AS {k}" for i, k in enumerate(_REVIEW_KEYS))}
FROM d WHERE len(parts) = 7"""

WRITE_REVIEW_TSV_SQL = "SELECT " + ", ".join(
    f"coalesce(regexp_replace({src}, '[\\t\\r\\n]', ' ', 'g'), '') AS {dst}"
    for src, dst in zip(schemas.REVIEW_FIELDS, schemas.REVIEW_TSV_HEADER)
) + " FROM review_log"

PARTITION_VIEWS_BY_HOUR_SQL = f"""WITH {PARSED_VIEWS},
h AS (SELECT *, CAST(floor(epoch_s / 86400) AS INTEGER) AS day_no FROM parsed_views)
SELECT record_id, arrival_ts, item_id, epoch_s, device_type, ip,
       CAST(year(DATE '1970-01-01' + day_no) AS INTEGER) AS year,
       CAST(month(DATE '1970-01-01' + day_no) AS INTEGER) AS month,
       CAST(day(DATE '1970-01-01' + day_no) AS INTEGER) AS day,
       CAST((((epoch_s % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour
FROM h"""

READ_ARRIVAL_WINDOW_SQL = """SELECT * FROM view_log
WHERE arrival_ts >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND arrival_ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'"""

REGISTER_LANDED_VIEWS_SQL = f"WITH {PARSED_VIEWS} SELECT * FROM parsed_views"
