"""The landing layout: records as JSON lines in folders per UTC arrival hour.

This is how the delivery service lands each log under its prefix. Folder names
come from ``arrival_ts`` in UTC whatever the session zone, so a reader can
select an arrival window by folder alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.functions.time import SECONDS_PER_DAY, utc_hour_parts

ARRIVAL_PARTS = schemas.HOUR_PARTS


def arrival_seconds(c="arrival_ts") -> Column:
    micros = F.unix_micros(F.col(c) if isinstance(c, str) else c)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def arrival_date(c="arrival_ts") -> Column:
    """The UTC date of an arrival time, whatever the session zone."""
    return F.date_from_unix_date(F.floor(arrival_seconds(c) / F.lit(SECONDS_PER_DAY)).cast("int"))


def with_arrival_hour(df: DataFrame, arrival_col: str = "arrival_ts") -> DataFrame:
    parts = utc_hour_parts(arrival_seconds(arrival_col))
    return df.select("*", *[parts[p].alias(p) for p in ARRIVAL_PARTS])


def land_by_arrival_hour(df: DataFrame, root: str, mode: str = "append") -> None:
    """Write records as JSON lines under ``root/year=/month=/day=/hour=`` of their arrival."""
    out = with_arrival_hour(df).hint("rebalance", *ARRIVAL_PARTS)
    (
        out.write.mode(mode)
        .partitionBy(*ARRIVAL_PARTS)
        .option("timestampFormat", schemas.JSON_TIMESTAMP_FORMAT)
        .json(root)
    )
