"""The persistent IP blocklist: a grow-only set of addresses stored as Parquet.

An upsert appends only the addresses not stored yet (an anti join against the
stored keys), never a NULL, each once, so a rerun stores nothing new. This is
idempotent for one writer at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.session import checkpoint_root
from clickguard.sinks.files import try_read


# Addresses per appended file (about 100 MB of Parquet).
ROWS_PER_FILE = 5_000_000


def read_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocklist (``ip, listed_at``); a missing store reads as no rows."""
    stored = try_read(spark, path, "parquet", schemas.BLOCKLIST)
    if stored is None:
        return spark.createDataFrame([], schemas.BLOCKLIST)
    return stored


def seed_blocklist(blocklist: DataFrame, path: str) -> None:
    """Store a blocklist table as the starting content of the store at ``path``."""
    blocklist.select("ip", "listed_at").where(F.col("ip").isNotNull()).dropDuplicates(["ip"]).write.mode(
        "overwrite"
    ).parquet(path)


def new_addresses(spark: SparkSession, ips: DataFrame, path: str) -> DataFrame:
    """Distinct non-NULL addresses of ``ips`` not yet in the store."""
    stored = read_blocklist(spark, path).select("ip")
    return ips.select("ip").where(F.col("ip").isNotNull()).distinct().join(stored, "ip", "left_anti")


def upsert_blocklist(spark: SparkSession, ips: DataFrame, path: str, listed_at=None) -> DataFrame:
    """Add the addresses of ``ips`` that the store lacks; returns the added rows.

    The new rows are fixed with a reliable checkpoint before they are
    appended, so the returned set is exactly what was stored even though the
    store changes underneath the plan.
    """
    stamp = F.current_timestamp() if listed_at is None else F.lit(listed_at).cast("timestamp")
    checkpoint_root(spark)
    fresh = new_addresses(spark, ips, path).select("ip", stamp.alias("listed_at")).checkpoint()
    n = fresh.count()
    if n:
        # A few files per upsert, sized by the number of new addresses, so the
        # store does not fragment into one small file per partition per run.
        fresh.coalesce(max(1, n // ROWS_PER_FILE)).write.mode("append").parquet(path)
    return fresh


def compact_blocklist(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Write a compacted copy of the store to ``out``: one row per address, few files.

    Each address keeps its earliest ``listed_at``. The old store is left as
    it is; pointing readers and writers at ``out`` is the caller's step.
    """
    stored = read_blocklist(spark, store)
    compacted = stored.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.min("listed_at").alias("listed_at"))
    n = compacted.count()
    compacted.coalesce(max(1, n // ROWS_PER_FILE)).write.mode("overwrite").parquet(out)
    return read_blocklist(spark, out)
