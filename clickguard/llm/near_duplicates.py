"""Exact Jaccard join of texts on word shingles, filtered by prefixes under several orders.

Put the shingles of all texts in one order. Two sets that are similar enough
share at least one of their first ones, whatever the order is. A pair is therefore
compared only if its prefixes meet under each of three orders:

0. shingles that one text alone has come first (they can't meet, so they are not
   even sent), then the others by their codes;
1. and 2. two independent shuffles of the codes.

Only groups are asked for, so pairs within a large group of near copies are not all
formed: a text that is similar to the plainest text of its prefix group is
settled, and only what this leaves apart is compared further.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.llm.components import components
from clickguard.llm.scratch import Scratch
from clickguard.llm.sketch import Repeated, repeated_codes
from clickguard.llm.words import mix, shingle_sets, slices, split_words
from clickguard.sources.tables import read_table

SHINGLE = 5
# Texts link when 100 * shared >= 75 * union, so 4 * shared >= 3 * union and 7 * shared >= 3 * (sum of sizes).
ORDERS = 3
# Places that want a set are sent to all tasks up to this size, which spares the sets, far larger, a shuffle.
BROADCAST_BYTES = 100 << 20
PLACE_BYTES = 100  # of memory for a place, which has only numbers and keys of one length


def _prefix_length(n: np.ndarray) -> np.ndarray:
    """So many first shingles of a set of ``n`` can't all miss a set with three quarters in common."""
    return n - (3 * n + 3) // 4 + 1


def _least_common(n):
    """So many of their first shingles similar sets have in common, if the smaller one has ``n``; prefixes are longer by one less."""
    return n // 40 + 1


def _whole_codes(code: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One code for each whole set. An empty set gets any."""
    return mix(np.add.reduceat(np.append(code, np.uint64(0)), np.cumsum(sizes) - sizes) + np.uint64(1))


def _set_codes(batches):
    for part in slices(batches):
        code, sizes = shingle_sets(split_words(part.column("text"), lower=True), SHINGLE)
        yield np.append(code, _whole_codes(code, sizes))


def _class_codes(batches):
    for batch in batches:
        yield batch.column("shingles").flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _sets(repeated: Repeated):
    """(doc_id, row_key, n_shingles, again, key, shingles); the last two only where three quarters may also be elsewhere.

    Where ``again`` is false, no other text has the same set.
    """

    def found(batches):
        for part in slices(batches):
            code, sizes = shingle_sets(split_words(part.column("text"), lower=True), SHINGLE)
            ends = np.cumsum(sizes)
            shared = np.add.reduceat(np.append(repeated(code), False).astype(np.int64), ends - sizes) * (sizes > 0)
            kept = (4 * shared >= 3 * sizes) & (sizes > 0)
            sets = [code[e - n : e] if k else None for e, n, k in zip(ends, sizes, kept, strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "row_key": part.column("row_key"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "again": pa.array(repeated(_whole_codes(code, sizes)), pa.bool_()),
                    "key": pa.array([None if x is None else hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                    "shingles": pa.array([None if x is None else x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                }
            )

    return found


def _prefixes(repeated: Repeated):
    """Add the number of shingles that may be elsewhere, ``shared``, and the prefix under order 0."""

    def found(batches):
        for batch in batches:
            shared, prefixes = [], []
            for codes in batch.column("shingles"):
                code = codes.values.to_numpy(zero_copy_only=False).view(np.uint64)
                elsewhere = np.sort(code[repeated(code)])
                shared.append(len(elsewhere))
                alone = len(code) - len(elsewhere)
                prefixes.append(elsewhere[: max(0, _prefix_length(len(code)) + _least_common(len(code)) - 1 - alone)].view(np.int64))
            more = [pa.array(shared, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "shared", "prefix"])

    return found


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """How many codes two ascending arrays have in common."""
    if len(one) > len(other):
        one, other = other, one
    return int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())


def _prepared(codes: pa.Scalar) -> list[np.ndarray]:
    """A set's prefixes under the further orders, then all of it, each ascending."""
    code = codes.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return [*(np.sort(mix(code + np.uint64(k)))[: _prefix_length(len(code))] for k in range(1, ORDERS)), np.sort(code)]


def _alike(one: list[np.ndarray], other: list[np.ndarray]) -> bool:
    """Whether two sets meet under every further order and then prove similar."""
    if not all(_common(x, y) for x, y in zip(one[:-1], other[:-1], strict=True)):
        return False
    return 7 * _common(one[-1], other[-1]) >= 3 * (len(one[-1]) + len(other[-1]))


def _similar(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The similar ones of given pairs of two blocks."""
    known = {number: _prepared(codes) for number, codes in zip(sets["number"].to_pylist(), sets["shingles"].combine_chunks(), strict=True)}
    kept = [_alike(known[a], known[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True)]
    return pairs.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _similar_across(sets: pa.Table) -> pa.Table:
    """Links between different labels of two blocks, or of one block with itself.

    Only pairs whose prefixes meet often enough under order 0 are looked at. What a link joins
    has one label from then on, so a few links settle a large group.
    """
    within = sets["one"][0] == sets["other"][0]
    label, block = (sets[c].combine_chunks().dictionary_encode().indices.to_numpy().copy() for c in ("label", "block"))
    known = [_prepared(codes) for codes in sets["shingles"].combine_chunks()]
    sizes = np.array([len(x[-1]) for x in known])
    prefix = sets["prefix"].combine_chunks()
    tokens, ends = prefix.flatten().to_numpy(), np.cumsum(prefix.value_lengths().to_numpy())
    order = np.argsort(tokens, kind="stable")
    owner = np.repeat(np.arange(len(known)), np.diff(ends, prepend=0))[order]
    low, high = (np.searchsorted(tokens[order], tokens, side) for side in ("left", "right"))
    links = []
    for i, end in enumerate(ends):
        common = np.zeros(len(known), np.int64)
        for k in range(ends[i - 1] if i else 0, end):
            common[owner[low[k] : high[k]]] += 1
        meets = common >= _least_common(np.minimum(sizes, sizes[i]))
        meets[: i + 1] = False
        meets &= (label != label[i]) & (4 * np.minimum(sizes, sizes[i]) >= 3 * np.maximum(sizes, sizes[i]))
        if not within:
            meets &= block != block[i]
        for j in np.flatnonzero(meets):
            if label[j] != label[i] and _alike(known[i], known[j]):
                links.append((i, j))
                label[label == label[j]] = label[i]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": sets["label"].take(pa.array(pairs[:, 0])), "b": sets["label"].take(pa.array(pairs[:, 1]))})


def _members(classes: DataFrame) -> DataFrame:
    """(token, number, n_shingles, hub): sets by the shingles that their prefixes under order 0 share with others.

    ``hub`` is the plainest set with that shingle. Who can't be similar to even the smallest of them is left out.
    A window sends each row once; an aggregate that is joined back would send it twice.
    """
    same_token = Window.partitionBy("token")
    members = classes.select("number", "n_shingles", "shared", F.explode("prefix").alias("token"))
    plainest = F.min(F.struct((F.col("n_shingles") - F.col("shared")).alias("alone"), "number")).over(same_token)
    size, least = F.count("*").over(same_token), F.min("n_shingles").over(same_token)
    members = members.select("*", size.alias("size"), least.alias("least"), plainest["number"].alias("hub"))
    members = members.where("size > 1 and 7 * shared >= 3 * (n_shingles + greatest(least, ceil(0.75 * n_shingles)))")
    return members.select("token", "number", "n_shingles", "hub")


def _blocks(near: DataFrame, size: int = 1 << 21) -> DataFrame:
    """(number, block): sets of one neighbourhood lie in one block, or in several if they have more than ``size`` shingles."""
    homes = near.groupBy("number").agg(F.max_by("hub", F.struct("common", "hub")).alias("home"), F.min("n_shingles").alias("n"))
    parts = homes.groupBy("home").agg(F.ceil(F.sum("n") / size).alias("parts"))
    homes = homes.join(parts, "home")
    shared = F.pmod(F.xxhash64("home"), F.lit((homes.agg(F.sum("n")).first()[0] or 0) // size + 1))
    own = F.xxhash64("home", F.pmod(F.xxhash64("number"), "parts"))
    return homes.select("number", F.when(F.col("parts") > 1, own).otherwise(shared).alias("block"))


def _with_sets(places: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Join ``sets`` to the ``places`` that want them, by number."""
    return sets.join(_sent_if_small(scratch.keep(places)), "number")


def _sent_if_small(places: DataFrame) -> DataFrame:
    return F.broadcast(places) if places.count() * PLACE_BYTES <= BROADCAST_BYTES else places


def _linked(pairs: DataFrame, classes: DataFrame, blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """The similar ones of ``pairs`` (a, b). A set is sent once for each two blocks, not for each pair."""
    for side in "ab":
        pairs = pairs.join(blocks.toDF(side, f"block_{side}"), side)
    pairs = scratch.keep(pairs)
    sides = [pairs.select("block_a", "block_b", F.col(side).alias("number")) for side in "ab"]
    places = sides[0].union(sides[1]).distinct().toDF("one", "other", "number")
    sets = _with_sets(places, classes.select("number", "shingles"), scratch)
    return pairs.groupBy("block_a", "block_b").cogroup(sets.groupBy("one", "other")).applyInArrow(_similar, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, row_key, group) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to. Texts without
    words, null ones included, link with nothing, not even with each other.
    Repeated rows give repeated rows. A null doc_id takes part in groups and
    never names one, unless it is alone in it. ``row_key`` is a hash of id and text,
    ``group`` a key of the group, null for texts that had no candidates.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    scratch = Scratch(spark, "near_duplicates")
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeated = repeated_codes(docs.select("text"), _set_codes, letters // 6)
    columns = "doc_id bigint, row_key bigint, n_shingles bigint, again boolean, key binary, shingles array<bigint>"
    sets = scratch.keep(docs.mapInArrow(_sets(repeated), columns).withColumn("place", F.monotonically_increasing_id()))
    repeated.free()

    # One class for each distinct set: copies meet here, by their keys alone, and are not compared again.
    first = scratch.keep(sets.where("key is not null and again").groupBy("key").agg(F.min("place").alias("place")).select("place"))
    copies = sets.where("key is not null and again").join(_sent_if_small(first), "place", "left_semi")
    classes = sets.where("key is not null and not again").select("key", "shingles").union(copies.select("key", "shingles"))
    classes = scratch.keep(classes.withColumn("n_shingles", F.size("shingles").cast("bigint")))
    shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    among = repeated_codes(classes.select("shingles"), _class_codes, shingles, rows=4)
    columns = "key binary, shingles array<bigint>, n_shingles bigint, shared bigint, prefix array<bigint>"
    classes = classes.mapInArrow(_prefixes(among), columns).where("4 * shared >= 3 * n_shingles")
    # From here on a class goes by a number, which takes a fraction of its key's room in a shuffle.
    classes = scratch.keep(classes.withColumn("number", F.monotonically_increasing_id()))
    among.free()

    enough = F.floor(F.ceil(0.75 * F.col("n_shingles")) / 40) + 1  # _least_common of the smallest set that can be similar

    members = scratch.keep(_members(classes))
    near = scratch.keep(members.groupBy("number", "hub").agg(F.count("*").alias("common"), F.min("n_shingles").alias("n_shingles")))
    blocks = scratch.keep(_blocks(near))
    nearest = near.where((F.col("number") != F.col("hub")) & (F.col("common") >= enough)).select(F.col("number").alias("a"), F.col("hub").alias("b"))
    settled = scratch.keep(_linked(nearest, classes, blocks, scratch))

    # What links have joined is settled. Sets of different labels that share a prefix shingle
    # are compared block by block: a set goes to each block where enough of its prefix is, and no pairs are stored.
    label = components(settled, scratch).withColumnRenamed("node", "number")
    labelled = scratch.keep(blocks.join(label, "number", "left").select("number", "block", F.coalesce("root", "number").alias("label")))
    same_token = Window.partitionBy("token")
    rest = members.drop("hub").join(_sent_if_small(labelled), "number")
    rest = rest.select("*", F.min("label").over(same_token).alias("low"), F.max("label").over(same_token).alias("high"))
    rest = scratch.keep(rest.where("low <> high").drop("low", "high"))
    places = rest.groupBy("token", F.col("block").alias("place")).agg(F.min("label").alias("low"), F.max("label").alias("high"))
    visits = rest.join(places, "token").where("low <> label or high <> label")
    visits = visits.groupBy("number", "n_shingles", "label", "block", "place").agg(F.count("*").alias("common")).where(F.col("common") >= enough)
    visits = visits.select("number", "label", "block", F.least("block", "place").alias("one"), F.greatest("block", "place").alias("other"))
    visits = _with_sets(visits, classes.select("number", "prefix", "shingles"), scratch)
    across = visits.groupBy("one", "other").applyInArrow(_similar_across, "a bigint, b bigint")
    top = components(across, scratch).toDF("node", "top")
    roots = label.join(top, F.col("root") == F.col("node"), "left").select("number", F.coalesce("top", "root").alias("root"))
    roots = roots.union(top.join(label, F.col("node") == F.col("number"), "left_anti"))
    roots = classes.select("key", "number").join(roots, "number").select("key", F.col("root").cast("string").cast("binary").alias("root"))

    # Rows without candidates have no key; they are set aside, since a join would send them all to one task.
    rows = sets.where("key is not null").drop("shingles", "again", "place").join(roots, "key", "left")
    rows = scratch.keep(rows.select("doc_id", "n_shingles", "row_key", F.coalesce("root", "key").alias("group")))
    # The names of groups are stored first: a join of two stored tables can split a group that holds very many rows.
    names = rows.groupBy("group").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("size")).where("size > 1").drop("size")
    rows = rows.join(scratch.keep(names), "group", "left").withColumn("component_id", F.coalesce("lowest", "doc_id"))
    columns = ["doc_id", "n_shingles", "component_id", "row_key", "group"]
    alone = sets.where("key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "row_key", F.col("key").alias("group"))
    return scratch.result(rows.select(*columns).union(alone.select(*columns)))


def first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest doc_id stays.

    Rows that repeat id and text go too. Texts without words are in no group and stay.
    """
    scratch = Scratch(docs.sparkSession, "first_of_groups")
    groups = near_duplicate_groups(docs).where("group is not null")
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    others = groups.join(scratch.keep(first), "group").where(F.col("row_key") != F.col("first.row_key")).select(F.col("row_key").alias("_row"))
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("bigint"), "text"))
    return keyed.join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: at least 75 % of five-word shingles in common, directly or through others."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
