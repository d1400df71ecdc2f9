"""The relational item table, reached over JDBC.

The caller passes the JDBC URL and connection properties; nothing here starts
or configures a database. Writes go in batches; reads split the key range into
parallel partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard import schemas

# Column types of the item table; description keeps the driver's default text type.
ITEM_TABLE_COLUMN_TYPES = "title VARCHAR(50), category VARCHAR(50)"


def write_items_jdbc(items: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000, num_partitions: int | None = None) -> None:
    """Create the item table if absent and append the items in batches of ``batchsize`` rows."""
    df = items.select(*schemas.ITEM_FIELDS)
    if num_partitions:
        df = df.coalesce(num_partitions)
    (
        df.write.mode("append")
        .option("batchsize", batchsize)
        .option("createTableColumnTypes", ITEM_TABLE_COLUMN_TYPES)
        .jdbc(url, table, properties=properties or {})
    )


def key_bounds(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest ``item_id`` of the table, from a one-row query run by the database."""
    row = spark.read.jdbc(
        url, f"(SELECT MIN(item_id) AS lo, MAX(item_id) AS hi FROM {table}) bounds", properties=properties or {}
    ).first()
    # Databases differ in the case of unquoted column names.
    values = {k.lower(): v for k, v in row.asDict().items()}
    lo, hi = values["lo"], values["hi"]
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_items_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str] | None = None,
    num_partitions: int = 16,
    lower: int | None = None,
    upper: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Scan the item table split into ``num_partitions`` ranges of ``item_id``.

    Without ``lower`` and ``upper`` the key range is looked up first.
    ``columns=["item_id"]`` reads the ids only; the projection is pushed into
    the database query.
    """
    if lower is None or upper is None:
        lower, upper = key_bounds(spark, url, table, properties)
    df = spark.read.jdbc(
        url,
        table,
        column="item_id",
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    df = df.select(*(columns or schemas.ITEM_FIELDS))
    if "title" in df.columns:
        df = df.withColumn("title", F.rtrim("title"))
    if "category" in df.columns:
        df = df.withColumn("category", F.rtrim("category"))
    return df


def export_items_json(items: DataFrame, path: str) -> None:
    """Unload items as JSON lines, one object per item, NULL description as ``null``."""
    items.select(*schemas.ITEM_FIELDS).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
