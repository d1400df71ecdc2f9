"""What shoppers look at one after the other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.time import bucket_start
from clickguard.operators.detection import SESSION_GAP_S
from clickguard.operators.ordering import top_k_per_group


def item_steps(views: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Steps from one item to another, over all addresses: ``item_id, next_item_id, steps``.

    ``views`` are parsed, each record once, none of the columns NULL. A step leads from a view to the one directly after it from the same
    address, if the items differ and less than ``gap_s`` seconds lie between them; equal seconds go by record id.

    An address's history is cut into pieces of ``gap_s`` seconds, so that a carrier address with a third of
    all views is spread over tasks. Each piece hands its last view on to the next one; a view
    further back is too old for a step.
    """
    rows = views.select("ip", bucket_start("epoch_s", gap_s).alias("piece"), "epoch_s", "record_id", "item_id", F.lit(False).alias("handed_on"))
    last = rows.groupBy("ip", "piece").agg(F.max(F.struct("epoch_s", "record_id", "item_id")).alias("last"))
    handed_on = last.select("ip", F.col("piece") + gap_s, "last.*", F.lit(True))
    before = Window.partitionBy("ip", "piece").orderBy("epoch_s", "record_id")
    pairs = rows.union(handed_on).select(
        F.lag("item_id").over(before).alias("item_id"),
        F.col("item_id").alias("next_item_id"),
        (F.col("epoch_s") - F.lag("epoch_s").over(before)).alias("pause"),
        "handed_on",
    )
    steps = pairs.where(~F.col("handed_on") & (F.col("item_id") != F.col("next_item_id")) & (F.col("pause") < gap_s))
    return steps.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("steps"))


def next_items(steps: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` items most often viewed next, ties to the smaller id: ``item_id, rank, next_item_id, steps``."""
    ranked = top_k_per_group(steps, "item_id", [F.desc("steps"), F.asc("next_item_id")], k)
    return ranked.select("item_id", "rank", "next_item_id", "steps")
