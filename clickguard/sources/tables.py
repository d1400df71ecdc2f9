"""Tables of the data lake, stored as ``<root>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickguard import schemas

TABLE_SCHEMAS = {
    "view_log": schemas.VIEW_WIRE,
    "review_log": schemas.REVIEW_WIRE,
    "catalog_rows": schemas.ITEMS,
    "ip_blocklist": schemas.BLOCKLIST,
    "log_lines": schemas.LOG_LINES,
    "review_labels": schemas.REVIEW_LABELS,
    "item_dump": schemas.ITEM_DUMP,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, *names: str) -> None:
    """Expose tables to SQL and ``spark.table`` under their names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def stream_table(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files as a stream; new files under the table are picked up as they land.

    The table may be one Parquet file or a folder of them. A stream source
    needs a glob or a folder, so the path is written as a glob that matches
    exactly ``<name>.parquet`` (the last letter as a one-character class).
    ``max_bytes_per_trigger`` bounds a micro-batch, to whole files and at least one.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
