"""File sinks: JSON lines, unquoted TSV logs, the item CSV and hourly layouts."""

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.functions.time import utc_hour_parts


# A compressed file is read by one task, so a file gets at most so many rows.
JSON_FILE_ROWS = 1_000_000


def _json_writer(df: DataFrame):
    """JSON lines repeat every field name, which gzip takes out again."""
    writer = df.write.option("timestampFormat", schemas.JSON_TIMESTAMP_FORMAT).option("ignoreNullFields", "true")
    return writer.option("compression", "gzip").option("maxRecordsPerFile", JSON_FILE_ROWS)


def overwrite_json(df: DataFrame, path: str) -> None:
    """Replace the output at ``path`` with ``df`` as JSON lines; reruns leave the same content."""
    _json_writer(df).mode("overwrite").json(path)


def append_json(df: DataFrame, path: str) -> None:
    """Add ``df`` as new JSON files at ``path``; earlier files stay."""
    _json_writer(df).mode("append").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", schemas.JSON_TIMESTAMP_FORMAT).json(path)


# Characters that would break a tab-separated line.
TSV_BREAKERS = "[\\t\\r\\n]"


def tsv_fields(df: DataFrame, fields: list[str], header: list[str]) -> DataFrame:
    """The log columns as strings named by the header, with tabs and line breaks made spaces."""
    return df.select(
        *[F.regexp_replace(F.col(f).cast("string"), TSV_BREAKERS, " ").alias(h) for f, h in zip(fields, header)]
    )


def write_tsv_log(df: DataFrame, path: str, kind: str, mode: str = "overwrite") -> None:
    """Write views or reviews as unquoted tab-separated files with a header line per file.

    No field is quoted or trimmed; NULL is an empty field.
    """
    if kind == "views":
        fields, header = schemas.VIEW_FIELDS, schemas.VIEW_TSV_HEADER
    elif kind == "reviews":
        fields, header = schemas.REVIEW_FIELDS, schemas.REVIEW_TSV_HEADER
    else:
        raise ValueError(f"unknown log kind {kind!r}")
    (
        tsv_fields(df, fields, header)
        .write.mode(mode)
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# Conventions under which the item CSV round-trips: values quoted where needed
# (quotes doubled), NULL as an empty unquoted field, the empty string as "".
ITEM_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ITEM_CSV_WRITE = {**ITEM_CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# When reading, the parser gives the null marker for an empty unquoted field and
# the empty value for "", so the marker must be text no field can hold.
ITEM_CSV_READ = {**ITEM_CSV_OPTIONS, "nullValue": "\u0000null\u0000", "emptyValue": "", "multiLine": "true"}


def write_items_csv(items: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the catalog as comma-separated files, each with the header line."""
    items.select(*schemas.ITEM_FIELDS).write.mode(mode).options(**ITEM_CSV_WRITE).csv(path)


def read_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an item CSV written by :func:`write_items_csv`."""
    return spark.read.schema(schemas.ITEMS).options(**ITEM_CSV_READ).csv(path)


HOUR_PARTS = schemas.HOUR_PARTS


def with_event_hour(df: DataFrame, epoch_col: str = "epoch_s") -> DataFrame:
    parts = utc_hour_parts(epoch_col)
    return df.select("*", *[parts[p].alias(p) for p in HOUR_PARTS])


def write_hourly(df: DataFrame, path: str, epoch_col: str = "epoch_s", fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Lay rows out in ``year=/month=/day=/hour=`` folders of the event's UTC hour.

    A rebalance on the folder key lets adaptive execution split a crowded hour
    over several tasks and merge quiet ones, so files stay near the target size.
    """
    out = with_event_hour(df, epoch_col).hint("rebalance", *HOUR_PARTS)
    out.write.mode(mode).partitionBy(*HOUR_PARTS).format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def replace_days(df: DataFrame, path: str, day: str, empty: Iterable[dt.date] = ()) -> None:
    """Write ``df`` into one folder per value of its date column ``day``; other days' folders stay as they are.

    A day that is written again replaces its earlier output. Days that have been worked on but gave
    no rows are named in ``empty``, so that nothing of an earlier run is left there.
    """
    writer = df.hint("rebalance", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(day).parquet(path)
    for folder in (f"{path}/{day}={date.isoformat()}" for date in empty):
        if path_exists(df.sparkSession, folder):
            df.drop(day).limit(0).write.mode("overwrite").parquet(folder)


def try_read(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The table stored at ``path``, or None when nothing is stored there."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def load_or_create(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    force: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Reuse the table stored at ``path``; build, store and reread it when absent or forced."""
    stored = None if force else try_read(spark, path, fmt)
    if stored is not None:
        return stored
    build().write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)
