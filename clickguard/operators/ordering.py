"""Ordering operators: top-k and dense row numbers over a global order.

Dense numbering of a large table must not funnel it through one task, so
``number_rows`` range-partitions on the sort key, numbers rows inside each
partition and adds the row count of all earlier partitions. Only the per-partition
counts (one row per partition) are combined in a single place.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.session import checkpoint_root


def _sort_cols(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order, k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``; ``k=None`` keeps all.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge
    of k rows per partition. The numbering then runs over at most k rows.
    """
    cols = _sort_cols(order)
    if k is None:
        return number_rows(df, cols, rank_col, cast="int")
    limited = df.orderBy(*cols).limit(k)
    w = Window.orderBy(*cols)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based rank per group.

    Spark plans the ``rank <= k`` filter as a group limit before the shuffle as
    well as after it, so every input partition sends at most ``k`` rows per
    group and a hot group cannot gather all its rows in one task.
    """
    w = Window.partitionBy(*([group] if isinstance(group, str) else group)).orderBy(*_sort_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order, name: str = "position", start: int = 1, cast: str = "bigint") -> DataFrame:
    """Add ``name``, the dense 1-based position of each row in ``order``.

    ``order`` must be a total order (ties would be numbered arbitrarily).
    Rows are range-partitioned on the sort key and sorted within partitions,
    so every partition holds a contiguous run of positions. The index inside a
    partition comes from ``monotonically_increasing_id`` (partition id in the
    upper bits, row index in the lower 33), with no further shuffle; the
    per-partition counts, one row per partition, give the offsets. The numbered
    rows are stored once with a reliable checkpoint: range boundaries come from
    a sample, so rows and counts must be taken from the same partitioning.
    """
    cols = _sort_cols(order)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    out = ranged.join(F.broadcast(offsets), "_part")
    pos: Column = (local + F.col("_offset") + F.lit(start)).cast(cast)
    return out.withColumn(name, pos).drop("_part", "_mid", "_offset")
