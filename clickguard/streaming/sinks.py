"""Micro-batch sinks that survive restarts and replays.

``write_batch`` puts a micro-batch in ``<path>/batch_id=<n>`` with overwrite,
so a replayed batch replaces its own output instead of adding to it.
An *update log* keeps, per micro-batch, the groups whose aggregate changed;
the current table is the latest row of each key.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").options(**(options or {})).format(fmt).save(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Every row written by :func:`write_batch` under ``path``, without the batch column.

    With a ``schema``, a stream that has not written any batch yet reads as no rows.
    """
    reader = spark.read.options(**(options or {})).format(fmt)
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    try:
        df = reader.load(path)
    except AnalysisException as e:
        if schema is None or e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current table of an update log: per key, the row of the latest micro-batch."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_update_log(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run an aggregating stream in update mode, logging each micro-batch's changed groups."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    w = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if query_name:
        w = w.queryName(query_name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch."""
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` or ``once`` trigger."""
    for q in queries:
        q.awaitTermination()
