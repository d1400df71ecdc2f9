"""Landing of raw log files as a stream.

New log lines are split into the shipper's string records and landed as JSON
lines under folders of their arrival hour; lines of the wrong width go to a
quarantine folder. One query does both: each micro-batch is read once and
kept while its two outputs are written.

The arrival time is stamped inside the streaming plan, where it is the
micro-batch time that Spark records in the checkpoint, so a replayed batch
gets the same time. Records go to ``year=/month=/day=/hour=/batch_id=``
folders with dynamic partition overwrite, and malformed lines to
``batch_id=`` folders, so a replay replaces exactly what the batch wrote.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard import schemas
from clickguard.functions.time import utc_hour_parts
from clickguard.sinks.landing import ARRIVAL_PARTS, arrival_seconds
from clickguard.sources.logs import split_log_lines
from clickguard.streaming.sinks import batch_folder


def land_batch(batch: DataFrame, batch_id: int, kind: str, landed: str, quarantine: str) -> None:
    """Write one micro-batch of stamped log lines; writing the same batch again replaces it."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records, bad = split_log_lines(batch, kind, extra=["arrival_ts"])
        parts = utc_hour_parts(arrival_seconds("arrival_ts"))
        records = records.select("*", *[parts[p].alias(p) for p in ARRIVAL_PARTS], F.lit(batch_id).alias("batch_id"))
        (
            records.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("timestampFormat", schemas.JSON_TIMESTAMP_FORMAT)
            .partitionBy(*ARRIVAL_PARTS, "batch_id")
            .json(landed)
        )
        bad.drop("arrival_ts").write.mode("overwrite").json(batch_folder(quarantine, batch_id))
    finally:
        batch.unpersist()


def land_log_stream(
    lines: DataFrame,
    kind: str,
    landed: str,
    quarantine: str,
    checkpoint: str,
    arrival: Column | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the landing query for one log kind."""
    stamped = lines.withColumn("arrival_ts", F.current_timestamp() if arrival is None else arrival)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, kind, landed, quarantine)

    return (
        stamped.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
