"""Landed event records: JSON lines under a delivery prefix, by arrival hour."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard import schemas


def wire_schema(kind: str):
    if kind == "views":
        return schemas.VIEW_WIRE
    if kind == "reviews":
        return schemas.REVIEW_WIRE
    raise ValueError(f"unknown event kind {kind!r}")


def read_event_json(spark: SparkSession, path: str, kind: str, schema=None) -> DataFrame:
    """Scan JSON-lines views or reviews under a path or glob with a declared all-string schema."""
    return (
        spark.read.schema(schema or wire_schema(kind))
        .option("timestampFormat", schemas.JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def _hour_key(t: dt.datetime) -> int:
    return ((t.year * 100 + t.month) * 100 + t.day) * 100 + t.hour


def read_arrival_range(spark: SparkSession, root: str, kind: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Records that arrived in ``[start, end)`` from a landing folder laid out by UTC arrival hour.

    The predicate on the folder columns prunes the scan to the arrival-hour
    folders that overlap the window; the exact predicate on ``arrival_ts``
    trims the edges when the window does not fall on whole hours. Naive
    datetimes are taken as UTC.
    """
    start, end = _utc(start), _utc(end)
    df = read_event_json(spark, root, kind, schema=_landed_schema(kind))
    key = ((F.col("year") * 100 + F.col("month")) * 100 + F.col("day")) * 100 + F.col("hour")
    first = _hour_key(start)
    last = _hour_key(end - dt.timedelta(microseconds=1))
    start_us = int(start.timestamp()) * 1_000_000 + start.microsecond
    end_us = int(end.timestamp()) * 1_000_000 + end.microsecond
    exact = (F.unix_micros("arrival_ts") >= F.lit(start_us)) & (F.unix_micros("arrival_ts") < F.lit(end_us))
    fields = [f.name for f in wire_schema(kind).fields]
    return df.where(key.between(first, last)).where(exact).select(*fields)


def stream_landed_events(spark: SparkSession, root: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landed records under ``root`` as a stream, oldest files first.

    The stream source lists the arrival-hour folders recursively, so records
    landed in new hours are picked up; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = (
        spark.readStream.schema(_landed_schema(kind))
        .option("timestampFormat", schemas.JSON_TIMESTAMP_FORMAT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(root).select(*[f.name for f in wire_schema(kind).fields])


def _landed_schema(kind: str):
    parts = [T.StructField(p, T.IntegerType(), True) for p in schemas.HOUR_PARTS]
    return T.StructType(list(wire_schema(kind).fields) + parts)


def create_external_table(spark: SparkSession, name: str, path: str, schema, fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Name files in place as an external table of the catalog.

    The catalog caches the table's file listing; files written later by other
    jobs show up after ``REFRESH TABLE <name>``.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **(options or {}))
    return spark.table(name)
