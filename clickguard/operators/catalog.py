"""The item catalog: table rules, renumbering and sampling.

Rules of the item table: title and category present and, after removing
trailing spaces, 1 to 50 characters long; the item id unique in the input.
Every row of a repeated id is rejected, exact copies included.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.operators.ordering import number_rows

MAX_TEXT = 50
ITEM_COLUMNS = ["item_id", "title", "description", "category"]


def _bad_text(c: str):
    t = F.rtrim(F.col(c))
    return F.col(c).isNull() | (F.length(t) < 1) | (F.length(t) > MAX_TEXT)


def repeated_ids(items: DataFrame) -> DataFrame:
    """Item ids that occur in more than one row: ``item_id, repeated``.

    Counted with partial aggregation, so even an id repeated in a large share
    of the rows is reduced inside every input partition.
    """
    return (
        items.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("item_id", F.lit(True).alias("repeated"))
    )


def _with_checks(items: DataFrame) -> DataFrame:
    """Items with the reasons they break the rules (empty when valid).

    The repeated ids, usually few, are joined back to the rows; adaptive
    execution broadcasts them when they are small.
    """
    flagged = items.join(repeated_ids(items), "item_id", "left")
    repeated = F.coalesce(F.col("repeated"), F.lit(False))
    return flagged.withColumn(
        "reasons",
        F.array_compact(
            F.array(
                F.when(_bad_text("title"), F.lit("title")),
                F.when(_bad_text("category"), F.lit("category")),
                F.when(repeated, F.lit("repeated_id")),
            )
        ),
    ).drop("repeated")


def checked_items(items: DataFrame) -> DataFrame:
    """Catalog rows with ``reasons``, the rules they break; valid ones lose trailing spaces of title and category."""
    valid = F.size("reasons") == 0
    trimmed = {c: F.when(valid, F.rtrim(c)).otherwise(F.col(c)) for c in ("title", "category")}
    return _with_checks(items.select(*ITEM_COLUMNS)).select(*[trimmed.get(c, F.col(c)).alias(c) for c in ITEM_COLUMNS], "reasons")


def prepare_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid items, rejected rows with ``reasons``)."""
    checked = checked_items(items)
    return checked.where(F.size("reasons") == 0).select(*ITEM_COLUMNS), checked.where(F.size("reasons") > 0)


def valid_items(items: DataFrame) -> DataFrame:
    return prepare_items(items)[0]


def rejected_items(items: DataFrame) -> DataFrame:
    return prepare_items(items)[1]


def merge_items(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored item table brought up to date by ``new`` valid items, with ``action``, what happened to each item.

    Items that ``new`` lacks are ``kept``; the others are ``inserted``, ``updated`` or
    ``unchanged``. Trailing spaces of title and category don't count. NULL equals NULL only.
    """

    def side(items, name):
        fields = [F.rtrim(c).alias(c) if c in ("title", "category") else F.col(c) for c in ITEM_COLUMNS]
        return items.select(F.struct(*fields).alias(name))

    both = side(stored, "old").join(side(new, "new"), F.col("old.item_id").eqNullSafe(F.col("new.item_id")), "full")
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    return both.select(F.coalesce("new", "old").alias("item"), action.alias("action")).select("item.*", "action")


def renumber_items(valid: DataFrame) -> DataFrame:
    """Dense new ids from 1 in ascending order of the old id: ``new_id, old_id, ...``."""
    numbered = number_rows(valid, ["item_id"], "new_id")
    return numbered.select(
        "new_id", F.col("item_id").alias("old_id"), "title", "description", "category"
    )


def sample_item_ids(valid: DataFrame, n: int = 100, seed: int = 7) -> DataFrame:
    """``n`` distinct item ids drawn without replacement, in random order: ``position, item_id``.

    Each id's draw key is a seeded hash of the id itself, so the sample does
    not depend on partitioning; the n smallest keys win and their key order is
    the random order.
    """
    key = F.xxhash64(F.lit(seed), F.col("item_id"))
    ids = valid.select("item_id").distinct().withColumn("_key", key)
    drawn = ids.orderBy("_key", "item_id").limit(n)
    w = Window.orderBy("_key", "item_id")
    return drawn.select(F.row_number().over(w).cast("bigint").alias("position"), "item_id")
