"""Address ranges in which blocked addresses prevail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS_PATTERN = rf"\A{_PART}(?:[.]{_PART}){{3}}\z"  # dotted IPv4, no leading zeros


def address_number(ip: str) -> Column:
    """A dotted IPv4 address as a number from 0 to 2^32 - 1; NULL for any other text."""
    parts = F.split(ip, "[.]")
    number = sum(F.get(parts, F.lit(i)).cast("bigint") * (1 << 8 * (3 - i)) for i in range(4))
    return F.when(F.col(ip).rlike(ADDRESS_PATTERN), number)


def network_name(lowest: Column, bits: Column) -> Column:
    parts = [F.shiftright(lowest, 8 * (3 - i)).bitwiseAND(F.lit(255)).cast("string") for i in range(4)]
    return F.concat(F.concat_ws(".", *parts), F.lit("/"), bits.cast("string"))


def _lowest(address: str | Column, bits: Column) -> Column:
    """The lowest address that shares the first ``bits`` bits."""
    size = F.pow(F.lit(2), 32 - bits).cast("bigint")
    address = F.col(address) if isinstance(address, str) else address
    return address - F.pmod(address, size)


def blocked_networks(views: DataFrame, blocklist: DataFrame, least: int = 4, widest: int = 16, narrowest: int = 28) -> DataFrame:
    """The largest networks with ``least`` active addresses or more, over half of them blocked: ``network, active_ips, blocked_ips, views_left``.

    ``views_left`` counts the views of the addresses in it that aren't blocked yet. Networks have ``widest`` to ``narrowest`` bits in common.
    Views are counted per address first, then per smallest network; only those few rows are repeated
    for every larger network around them.
    """
    per_ip = views.groupBy("ip").agg(F.count(F.lit(1)).alias("views")).withColumn("address", address_number("ip")).where("address is not null")
    listed = blocklist.select("ip").where("ip is not null").distinct().withColumn("listed", F.lit(True))
    per_ip = per_ip.join(listed, "ip", "left")
    left = F.sum(F.when(F.col("listed").isNull(), F.col("views")).otherwise(0))
    smallest = per_ip.groupBy(_lowest("address", F.lit(narrowest)).alias("cell")).agg(F.count(F.lit(1)).alias("active"), F.count("listed").alias("blocked"), left.alias("left"))
    around = smallest.select("*", F.explode(F.sequence(F.lit(widest), F.lit(narrowest))).alias("bits"))
    networks = around.groupBy("bits", _lowest("cell", F.col("bits")).alias("lowest")).agg(
        F.sum("active").alias("active_ips"), F.sum("blocked").alias("blocked_ips"), F.sum("left").alias("views_left")
    )
    networks = networks.where((F.col("active_ips") >= least) & (2 * F.col("blocked_ips") > F.col("active_ips")))
    larger = networks.where(F.col("bits") > widest).select(
        F.col("bits").alias("own_bits"), F.col("lowest").alias("own_lowest"), F.explode(F.sequence(F.lit(widest), F.col("bits") - 1)).alias("bits")
    )
    larger = larger.withColumn("lowest", _lowest("own_lowest", F.col("bits")))
    inside = larger.join(networks.select("bits", "lowest"), ["bits", "lowest"], "left_semi")
    inside = inside.select(F.col("own_bits").alias("bits"), F.col("own_lowest").alias("lowest")).distinct()
    kept = networks.join(inside, ["bits", "lowest"], "left_anti")
    return kept.select(network_name(F.col("lowest"), F.col("bits")).alias("network"), "active_ips", "blocked_ips", "views_left")
