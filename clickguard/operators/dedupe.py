"""Removal of delivery retries.

A retry repeats a record under the same ``record_id``. One copy per id is kept,
the one with the earliest ``arrival_ts``: a ``row_number`` window on
``record_id`` ordered by arrival, filtered to the first row. Spark turns that
filter into a group limit on both sides of the shuffle, so each input
partition already forwards one copy per id, and the rows are shuffled once.
Record ids are random 63-bit keys, so no partition is hot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_records(df: DataFrame, key: str = "record_id", order: str = "arrival_ts") -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order``, columns unchanged."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
