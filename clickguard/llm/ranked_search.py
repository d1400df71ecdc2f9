"""Ranked search of texts through an index stratified by length.

A document's length enters its scores only through a whole number m. Documents
with equal m form a stratum, and within it a term's postings lie by tf: all documents that have
a term equally often get the same for it, so that impact is computed once. The
greatest impacts of a stratum bound the scores in it. Strata are visited by falling bounds,
and those that can't reach a query's best documents so far are passed over.

The index is a table like any other: write it once and search it as often as needed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.llm.scratch import Scratch
from clickguard.llm.words import NO_TERM, count_words, mix, slices, split_words
from clickguard.sources.tables import read_table

INDEX = "m bigint, docs array<bigint>, terms array<bigint>, tfs array<int>, sizes array<int>, places array<int>"
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes last among equal scores
PIECE_TERMS = 1 << 15  # a stratum with more terms than that is stored in several rows
STRATA = 256  # rows of the index whose bounds are computed together


class Queries(NamedTuple):
    """Ids, the codes of all their terms in ascending order with the weight of each, and which query (row) has which term (column)."""

    ids: list[int]
    terms: np.ndarray
    weights: np.ndarray
    uses: np.ndarray


def _lengths(batches):
    for part in slices(batches):
        n, docs = np.unique(count_words(part.column("text"), NO_TERM), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["n", "docs"])


def _term_counts(docs: int, total: int, m: np.ndarray, pieces: np.ndarray):
    """(m, piece, doc, terms, tfs) of every document that has a term; ``pieces`` tells in how many a stratum of ``m`` is cut."""

    def found(batches):
        for part in slices(batches):
            words = split_words(part.column("text"), lower=True, between=NO_TERM)
            n = np.diff(words.first)
            order = np.lexsort((words.code, words.row))
            code, row = words.code[order], words.row[order]
            start = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (row[1:] != row[:-1]))) if len(code) else np.zeros(0, np.int64)
            tf = np.diff(start, append=len(code))
            own = 10 + 90 * n * docs // max(1, total)
            doc = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
            piece = mix(doc.view(np.uint64) + np.arange(len(doc), dtype=np.uint64)) % pieces[np.minimum(np.searchsorted(m, own), len(m) - 1)]
            ends = pa.array(np.searchsorted(row[start], np.arange(len(n) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (code[start].view(np.int64), tf.astype(np.int32))]
            columns = [pa.array(own), pa.array(piece.astype(np.int32)), pa.array(doc), *lists]
            batch = pa.RecordBatch.from_arrays(columns, ["m", "piece", "doc", "terms", "tfs"])
            yield batch.filter(pa.array(n > 0))

    return found


def _strata(batches):
    """Rows of the index from documents in the order of ``m``."""
    for batch in batches:
        m, sizes = batch.column("m").to_numpy(), pc.list_value_length(batch.column("terms")).to_numpy()
        new = np.append(True, m[1:] != m[:-1])
        new |= np.append(False, np.diff(np.cumsum(sizes) // PIECE_TERMS) > 0)
        first = np.flatnonzero(new)
        stratum = np.cumsum(new) - 1
        place = np.repeat(np.arange(len(m)) - first[stratum], sizes)
        of, term, tf = np.repeat(stratum, sizes), *(batch.column(c).flatten().to_numpy() for c in ("terms", "tfs"))
        order = np.lexsort((tf, term, of))
        of, term, tf, place = of[order], term[order], tf[order], place[order]
        start = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])))
        lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        groups, every = np.searchsorted(of[start], np.arange(len(first) + 1)), np.searchsorted(of, np.arange(len(first) + 1))
        columns = [
            pa.array(m[first]), lists(np.append(first, len(m)), batch.column("doc").to_numpy()), lists(groups, term[start]), lists(groups, tf[start]),
            lists(groups, np.diff(start, append=len(of)).astype(np.int32)), lists(every, place.astype(np.int32)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["m", "docs", "terms", "tfs", "sizes", "places"])


def build_index(docs: DataFrame) -> DataFrame:
    """Index all of ``docs`` (doc_id, text); write the result to keep it.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. Texts
    without any are not in the index. Repeated rows are indexed as often as they occur. A stratum that holds many documents, as copies of one text
    make it, is dealt out in pieces. The numbers of documents by length, no more than the longest text has terms, come to the driver.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    lengths = docs.select("text").mapInArrow(_lengths, "n bigint, docs bigint").where("n > 0").groupBy("n").agg(F.sum("docs").alias("docs")).toArrow()
    n, count = lengths["n"].to_numpy(), lengths["docs"].to_numpy()
    total = int((n * count).sum())
    m, stratum = np.unique(10 + 90 * n * int(count.sum()) // max(1, total), return_inverse=True)
    pieces = np.bincount(stratum, n * count, len(m)).astype(np.uint64) // np.uint64(PIECE_TERMS) + np.uint64(1)
    found = _term_counts(int(count.sum()), total, m, pieces if len(m) else np.ones(1, np.uint64))
    terms = docs.mapInArrow(found, "m bigint, piece int, doc bigint, terms array<bigint>, tfs array<int>")
    return terms.repartition("m", "piece").sortWithinPartitions("m", "piece").drop("piece").mapInArrow(_strata, INDEX)


def _known(part: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the postings of one term and tf that a query asks for: where they are, their stratum, the place of the term."""
    code = part.column("terms").flatten().to_numpy().view(np.uint64)
    place = np.minimum(np.searchsorted(terms, code), len(terms) - 1)
    at = np.flatnonzero(terms[place] == code)
    return at, pc.list_parent_indices(part.column("terms")).to_numpy()[at], place[at]


def _frequencies(shared):
    """In how many documents each term occurs, by its place; at -1, the number of documents."""

    def found(batches):
        terms = shared.value
        counts = np.zeros(len(terms) + 1, np.int64)
        for part in batches:
            at, _, place = _known(part, terms)
            counts[:-1] += np.bincount(place, part.column("sizes").flatten().to_numpy()[at], len(terms)).astype(np.int64)
            counts[-1] += pc.sum(part.column("n")).as_py() or 0
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(terms)), -1)), pa.array(counts)], ["place", "df"])

    return found


class _Best:
    """The best ``k`` documents of each query so far; ``least`` is the score below which a document can't be among them."""

    def __init__(self, queries: int, k: int):
        self.k, self.least, self.waiting = k, np.zeros(queries), 0
        self.parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        self.parts.append((query, doc, score))
        self.waiting += len(query)
        if self.waiting > 4 * self.k * len(self.least):
            self.sort()

    def sort(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, doc, score = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        kept = rank < self.k
        self.parts, self.waiting = [(query[kept], doc[kept], score[kept])], 0
        return self.parts[0]


def _visit(part: pa.RecordBatch, queries: Queries, best: _Best) -> None:
    """Score the strata of some rows of the index, those with the greatest bounds first."""
    at, stratum, term = _known(part, queries.terms)
    tf, sizes, m = (part.column(c) for c in ("tfs", "sizes", "m"))
    tf, m = tf.flatten().to_numpy()[at].astype(np.int64), m.to_numpy()
    impact = queries.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[stratum]))
    greatest = np.zeros((len(queries.terms), part.num_rows))
    greatest[term, stratum] = impact  # a term's last postings have the greatest tf
    bounds = queries.uses @ greatest
    size = sizes.flatten().to_numpy()
    start = np.append(0, np.cumsum(size))[at]
    size, places = size[at], part.column("places").flatten().to_numpy()
    cuts = np.searchsorted(stratum, np.arange(part.num_rows + 1))
    for s in np.argsort(-bounds.max(0), kind="stable"):
        asking = np.flatnonzero((bounds[:, s] >= best.least) & (bounds[:, s] > 0))
        if not len(asking):
            continue
        doc = part.column("docs")[s].values.to_numpy()
        own = slice(cuts[s], cuts[s + 1])
        terms, row = np.unique(term[own], return_inverse=True)
        impacts = np.zeros((len(terms), len(doc)))
        n = size[own]
        where = np.repeat(start[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        impacts[np.repeat(row, n), places[where]] = np.repeat(impact[own], n)
        scores = queries.uses[np.ix_(asking, terms)] @ impacts  # whole numbers far below 2^53, so exact
        query, place = np.nonzero((scores >= best.least[asking, None]) & (scores > 0))
        best.add(asking[query], doc[place], scores[query, place])


def search(index: DataFrame, items: DataFrame, k: int = 10, block: int = 512) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``index`` that score highest for each of ``items`` (item_id, text).

    Only scores above 0 count; equal ones go by ascending doc_id. Rows with the same item_id are one query with the terms of all, each
    counted once; queries without terms find nothing. All tasks get the queries, ``block`` ids at a time, and return their own best ones.
    """
    sc = index.sparkSession.sparkContext
    ids = items.select(F.col("item_id").cast("bigint"), "text").where("text is not null")
    blocks = ids.select("item_id").distinct().count() // block + 1
    results = []
    for b in range(blocks):
        rows = ids.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toArrow()
        words = split_words(rows["text"].combine_chunks(), lower=True, between=NO_TERM)
        names = rows["item_id"].combine_chunks().dictionary_encode("encode")
        terms, column = np.unique(words.code, return_inverse=True)
        uses = np.zeros((len(names.dictionary), len(terms)))
        uses[names.indices.to_numpy()[words.row], column] = 1
        if not len(terms):
            continue
        counted = index.select("terms", "sizes", F.size("docs").alias("n")).mapInArrow(_frequencies(sc.broadcast(terms)), "place bigint, df bigint")
        df = dict(counted.groupBy("place").agg(F.sum("df")).collect())
        n = df.pop(-1, 0)
        weights = np.floor(1000 * np.log((2 * n + 2) / (2 * np.array([df.get(i, 0) for i in range(len(terms))]) + 1))).astype(np.int64)
        shared = sc.broadcast(Queries(names.dictionary.to_pylist(), terms, weights, uses))

        def found(batches, shared=shared):
            queries = shared.value
            best = _Best(len(queries.ids), k)
            for batch in batches:
                for at in range(0, batch.num_rows, STRATA):
                    _visit(batch.slice(at, STRATA), queries, best)
            query, doc, score = best.sort()
            ids = pa.array(queries.ids, pa.int64()).take(pa.array(query))
            yield pa.RecordBatch.from_arrays([ids, pa.array(doc), pa.array(score.astype(np.int64))], ["item_id", "doc_id", "score"])

        results.append(index.mapInArrow(found, "item_id bigint, doc_id bigint, score bigint"))
    if not results:
        return index.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best = results[0]
    for more in results[1:]:
        best = best.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to see what a corpus knows about it."""
    scratch = Scratch(spark, "ranked_search")
    index = scratch.keep(build_index(read_table(spark, root, "documents")))
    return scratch.result(search(index, read_table(spark, root, "benchmark")))
