"""Codes in place of addresses, for logs that leave the team.

A code is the HMAC-SHA-256 of the address under a secret key: equal addresses have equal codes, so counts, joins and filters
still work, but a list of all addresses is of no use without the key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_BLOCK = 64  # bytes that SHA-256 takes in at a time
INNER, OUTER = 0x36, 0x5C  # pads of RFC 2104


def key_table(spark: SparkSession, key: bytes) -> DataFrame:
    """One row with the two padded forms of ``key``.

    The key stays data: plans, and with them event logs, show the values of literals, but not the rows of a table.
    """
    if not 16 <= len(key) <= HASH_BLOCK:
        raise ValueError(f"the key must have 16 to {HASH_BLOCK} bytes")
    block = key.ljust(HASH_BLOCK, b"\0")
    pads = {name: bytearray(b ^ pad for b in block) for name, pad in (("inner_key", INNER), ("outer_key", OUTER))}
    return spark.sql("SELECT * FROM VALUES (:inner_key, :outer_key) AS (inner_key, outer_key)", args=pads)


def address_code(ip: Column, keys: DataFrame) -> Column:
    """The code of an address, 64 hexadecimal digits; NULL stays NULL, any other text has a code."""
    inner, outer = keys.select("inner_key").scalar(), keys.select("outer_key").scalar()
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(ip, "UTF-8")), 256))), 256)


def hide_addresses(table: DataFrame, keys: DataFrame) -> DataFrame:
    """``table`` with a code in place of each ``ip``; rows and other columns unchanged."""
    return table.withColumn("ip", address_code(F.col("ip"), keys))
