"""Test items found in training texts by greedy string tiling, in whatever order their parts appear.

Texts that share a seed, a short run of words, with a test item are compared
with it: the longest run that both have is marked as a tile, then the longest of
what is left, and so on. The share of an item's words under tiles tells how much of
it has leaked.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.words import Words, runs, slices, split_words
from clickguard.sources.tables import read_table

BASE = 0x9E3779B97F4A7C15
LEAK = "array<struct<item_id: bigint, covered: double, tiles: int>>"


class TestItems(NamedTuple):
    """Ids and word codes of test items, their seeds in ascending order with the items that have them, and the seeds' lengths."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    lengths: list[int]

    __test__ = False


def _seeds(words: Words, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all runs of these lengths, with their rows and lengths."""
    found = [runs(words, n) for n in lengths]
    return np.concatenate([x[0] for x in found]), words.row[np.concatenate([x[1] for x in found])], np.repeat(lengths, [len(x[0]) for x in found])


def index_items(rows: list, seed: int) -> TestItems:
    """Index (item_id, text) rows; the seed of an item with fewer than ``seed`` words is the whole item."""
    words = split_words(pa.array([r[1] for r in rows], pa.string()), lower=True)
    sizes = np.minimum(np.diff(words.first), seed)
    lengths = sorted({seed, *sizes[sizes > 0].tolist()})
    codes, row, length = _seeds(words, lengths)
    own = length == sizes[row]
    pairs = np.unique(np.rec.fromarrays([codes[own], row[own]], names="seed,owner"))
    lists = [words.code[a:b] for a, b in zip(words.first, words.first[1:])]
    return TestItems([r[0] for r in rows], lists, pairs["seed"], pairs["owner"], lengths)


def _unmarked_runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin codes of all runs of ``length`` free words, and where they start."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(words) - 1, BASE, np.uint64)))
    undone = np.cumprod(np.append(np.uint64(1), np.full(n - 1, pow(BASE, -1, 1 << 64), np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    codes = (sums[length:] - sums[:n]) * undone
    taken = np.append(0, np.cumsum(~free))
    at = np.flatnonzero(taken[length:] == taken[:n])
    return codes[at], at


def _longest_run(free: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
    return int((edges[1::2] - edges[::2]).max(initial=0))


def tile(item: np.ndarray, text: np.ndarray, shortest: int) -> tuple[int, int]:
    """Words of ``item`` covered by tiles that ``text`` has too, and the number of tiles.

    Tiles have at least ``shortest`` words and overlap in neither. Longer ones are marked first,
    of equal ones that which starts first in the item.
    """
    free_item, free_text = np.ones(len(item), bool), np.isin(text, item)
    tiles, length = 0, len(item)
    while (length := min(length, _longest_run(free_item), _longest_run(free_text))) >= shortest:
        codes, places = _unmarked_runs(text, free_text, length)
        where: dict[int, list[int]] = {}
        for code, place in zip(codes.tolist(), places.tolist(), strict=True):
            where.setdefault(code, []).append(place)
        for code, a in zip(*(x.tolist() for x in _unmarked_runs(item, free_item, length)), strict=True):
            if not free_item[a : a + length].all():
                continue
            for b in where.get(code, ()):
                if free_text[b : b + length].all() and (item[a : a + length] == text[b : b + length]).all():
                    free_item[a : a + length] = free_text[b : b + length] = False
                    tiles += 1
                    break
        length -= 1
    return int(len(item) - free_item.sum()), tiles


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5, seed: int = 5, fewest: int = 1, block_bytes: int = 32 << 20) -> DataFrame:
    """Add ``leaks``: the test items of which each text has at least the share ``least`` of the words.

    ``docs`` needs ``text``, ``items`` has (item_id, text). Letter case A-Z doesn't count; tiles have ``seed``
    words or more. One such run is no leak yet: a short item must be covered by more than that, or
    wholly if it has no more words. ``fewest`` is the least number of covered words; an item of one common word is
    in very many texts, so ask for more than common phrases have before dropping any. Items are indexed and sent to the tasks in blocks of about
    ``block_bytes`` of text, so that any number of them can be used. Null and
    empty texts have no leaks, repeated items are reported once each.
    """
    sc = docs.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("bigint"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    rest = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAK))
    at, schema = rest.columns.index("text"), rest.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = sc.broadcast(index_items([tuple(r) for r in rows], seed))

        def found(batches, shared=shared):
            known = shared.value
            for part in slices(batches):
                words = split_words(part.column(at), lower=True)
                codes, rows, _ = _seeds(words, known.lengths)
                low = np.searchsorted(known.seeds, codes)
                hits = np.flatnonzero(known.seeds[np.minimum(low, len(known.seeds) - 1)] == codes) if len(known.seeds) else []
                pairs = set()
                for h in hits:
                    high = np.searchsorted(known.seeds, codes[h], "right")
                    pairs.update((int(rows[h]), int(o)) for o in known.owners[low[h] : high])
                leaks = part.column(part.num_columns - 1).to_pylist()
                for row, owner in sorted(pairs):
                    item = known.words[owner]
                    covered, tiles = tile(item, words.code[words.first[row] : words.first[row + 1]], min(seed, len(item)))
                    if covered >= max(fewest, least * len(item), min(len(item), seed + 1)):
                        leaks[row].append({"item_id": known.ids[owner], "covered": covered / len(item), "tiles": tiles})
                last = pa.array(leaks, part.schema.field(part.num_columns - 1).type)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], last], part.schema.names)

        rest = rest.mapInArrow(found, schema)
    return rest


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that have half of a benchmark item's words or more, with the items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
