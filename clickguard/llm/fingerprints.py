"""Document fingerprints: all shingle hashes below a fixed fraction of the hash range.

Longer texts keep more hashes, so a short text can be recognised inside a long one, and the
fingerprint of joined texts is the union of theirs. Everything is a column expression.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.sources.tables import read_table

FRACTION = 0.2


def sketch(text: Column, fraction: float = FRACTION, length: int = 5) -> Column:
    """A struct of ``whole``, a hash of all words, and ``kept``, the ascending hashes of shingles below ``fraction``.

    Letter case and the kind of white space don't count. A text with fewer words
    than ``length`` has them all as its one shingle; null is an empty text.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    below = int(-(2**63) + fraction * 2**64)

    def kept(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))
        hashes = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < below)))
        return F.struct(F.xxhash64(words).alias("whole"), hashes.alias("kept"))

    return F.transform(F.array(words), kept)[0]  # the words are made once


def fingerprint(found: Column) -> Column:
    """A sketch as text: the hash of the whole, then the kept ones, in hexadecimal digits."""
    return F.array_join(F.transform(F.concat(F.array(found["whole"]), found["kept"]), lambda h: F.lower(F.hex(h))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of shingles in common, of all that either text has.

    Where neither text has kept a hash, it is 1 for equal texts, else 0.
    """
    either = F.size(F.array_union(one["kept"], other["kept"]))
    both = F.size(F.array_intersect(one["kept"], other["kept"]))
    return F.when(one["whole"] == other["whole"], 1.0).when(either == 0, 0.0).otherwise(both / either)


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the shingles of ``one`` that ``other`` has; null if ``one`` has kept none."""
    return F.size(F.array_intersect(one["kept"], other["kept"])) / F.nullif(F.size(one["kept"]), F.lit(0))


def _below(bounds: list[int], value: Column) -> Column:
    """How many of the ascending ``bounds`` are smaller than ``value``, by binary search."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    table = F.array(*(F.lit(b).cast("bigint") for b in bounds))
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) < value, at + step).otherwise(at)
    )


def with_next(docs: DataFrame, columns: list[str], rows_per_range: int = 2_000) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row with the next smaller doc_id; after the last comes the first.

    Rows are dealt by ranges of doc_id that end at ids of the table; the row at such an end
    also goes to the range above it, as what follows its last row. Rows with the same id follow
    each other by their columns; null ids come last.
    """
    ranges = min(10_000, docs.count() // rows_per_range + 1)
    ends = F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 100_000)
    found = docs.agg(ends.alias("ends"), F.max("doc_id").alias("top")).first()
    bounds = sorted(set(found["ends"] or [])) if ranges > 1 else []
    top = F.lit(found["top"]).cast("bigint")
    own = F.coalesce(_below(bounds, F.col("doc_id")), F.lit(0)) if bounds else F.lit(0)
    guest = F.col("doc_id").isin(bounds) if bounds else F.lit(False)
    places = F.array_compact(
        F.array(
            F.struct(own.alias("range"), F.lit(0).alias("guest")),
            F.when(guest, F.struct((own + 1).alias("range"), F.lit(1).alias("guest"))),
            F.when(F.col("doc_id").eqNullSafe(top), F.struct(F.lit(0).alias("range"), F.lit(2).alias("guest"))),
        )
    )
    placed = docs.select("*", F.explode(places).alias("_at"))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc_nulls_last("doc_id"), *columns)
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("_at.guest = 0").drop("_at")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited one, whose second half comes from the next document."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("found", sketch(F.col("text"))), ["text", "found"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.col("next.text"), F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "found", F.col("next.found").alias("next"))
    docs = docs.withColumn("edited_found", sketch(F.col("edited")))
    own, changed = F.col("found"), F.col("edited_found")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(own).alias("fingerprint"),
        fingerprint(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next")).alias("near_next"),
    )
