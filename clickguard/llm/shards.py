"""Shards of bounded size by extendible hashing, as DataFrame operations.

A row's shard is named by the first bits of its hash. Only a shard over the limit is
split on one more bit, so most names stay as they are when a table grows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.scratch import Scratch
from clickguard.sources.tables import read_table

STEP = 8  # bits looked at in one pass over the rows


def assign_shards(rows: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Add ``shard``, a string of bits, and ``shard_bytes``, the sum of ``size`` in it, at most ``limit``.

    A row that alone exceeds the limit has a shard of its own. The bits come from a hash of ``key``; rows with the same key are
    told apart by further bits from their other columns, then from their places,
    so that a key with very many rows is split too. Null sizes count as 0. One small table fits in the shard "".
    """
    scratch = Scratch(rows.sparkSession, "shards")
    hashes = [F.xxhash64(key), F.xxhash64(*rows.columns), F.xxhash64(F.monotonically_increasing_id())]
    named = [h.alias(f"hash{i}") for i, h in enumerate(hashes)]
    # The caller's columns travel in one, so that none has the name of another here.
    own = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "shard_bytes"))).alias("row")
    rows = scratch.keep(rows.select(own, F.coalesce(F.col(size), F.lit(0)).alias("size"), *named))
    bits = F.concat(*(F.lpad(F.bin(f"hash{i}"), 64, "0") for i in range(len(hashes))))
    prefix = lambda text, n: F.substring(text, F.lit(1), n if isinstance(n, Column) else F.lit(n))

    waiting, assigned, depth = rows.select("row", "size", bits.alias("bits")), None, 0
    while True:
        cells = waiting.groupBy(prefix("bits", depth + STEP).alias("cell"))
        cells = scratch.keep(cells.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")))
        levels = F.explode(F.sequence(F.lit(depth and depth + 1), F.lit(depth + STEP))).alias("depth")
        buckets = cells.select("*", levels).withColumn("shard", prefix("cell", F.col("depth")))
        full = buckets.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n"))
        fitting = full.where((F.col("shard_bytes") <= limit) | (F.col("n") == 1)).select("shard", "shard_bytes")
        largest = F.min(F.struct("depth", "shard", "shard_bytes")).alias("s")
        directory = scratch.keep(buckets.join(fitting, "shard").groupBy("cell").agg(largest).select("cell", "s.shard", "s.shard_bytes"))
        looked_up = waiting.withColumn("cell", prefix("bits", depth + STEP)).join(directory, "cell", "left").drop("cell")
        done = looked_up.where("shard is not null").select("row.*", "shard", "shard_bytes")
        assigned = done if assigned is None else assigned.union(done)
        if cells.join(directory, "cell", "left_anti").isEmpty():
            return scratch.result(assigned)
        waiting = looked_up.where("shard is null").drop("shard", "shard_bytes")
        depth += STEP


def write_shards(rows: DataFrame, path: str, key: str, size: str, limit: int) -> None:
    """Write each shard as one file in a folder ``shard=<bits>`` under ``path``."""
    named = assign_shards(rows, key, size, limit).withColumn("shard", F.concat(F.lit("b"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with at most 32 MB of text in each."""
    docs = read_table(spark, root, "documents").select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return assign_shards(docs, "doc_id", "n_bytes", 32 << 20)
