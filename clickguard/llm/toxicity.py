"""Toxicity of texts by their nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over the terms that tell toxic from
other examples; without that choice, the rare words of a long text would drown the few that matter. An
inverted index of the examples keeps, for each term and block of examples, the greatest
weight. Their sums bound the similarity to a whole block, so most blocks are never looked into.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.language import remainder
from clickguard.llm.words import NO_TERM, Words, slices, split_words
from clickguard.sources.tables import read_table

BLOCK = 64  # examples whose greatest weights are kept together
EVIDENCE = "array<struct<doc_id: bigint, similarity: double, toxic: double>>"


class Examples(NamedTuple):
    """Terms by code with their weights, and an inverted index of distinct example vectors.

    ``example`` and ``weight`` are the postings of all terms, one after the other; ``start[t, b]`` is where those of term t in block b
    begin and ``most[t, b]`` their greatest weight. ``votes`` and ``toxic`` have the number of texts of each vector and how many of
    them are toxic, ``doc`` one of them. ``blank`` is the share of toxic texts among those without any of the terms.
    """

    terms: np.ndarray
    idf: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    start: np.ndarray
    most: np.ndarray
    votes: np.ndarray
    toxic: np.ndarray
    doc: np.ndarray
    blank: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples, or more if the last ones are equally similar, and their cosines."""
        bounds = weights @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")
        found, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in order:
            if bounds[block] <= 0 or bounds[block] < least - 1e-9:
                break
            sums = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                a, b = self.start[term, block], self.start[term, block + 1]
                sums[self.example[a:b] - block * BLOCK] += weight * self.weight[a:b]
            at = np.flatnonzero(sums > max(0.0, least - 1e-9))
            found, cosines = np.append(found, at + block * BLOCK), np.append(cosines, sums[at])
            if len(found) > k:
                least = np.partition(cosines, -k)[-k]
                near = cosines >= least - 1e-9  # sums in another order may differ in their last digits
                found, cosines = found[near], cosines[near]
        return found, cosines


def _by_text(words: Words, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and number of each distinct term of each text; with ``terms``, of those alone, their places instead of codes."""
    code, row = words.code, words.row
    if terms is not None:
        place = np.minimum(np.searchsorted(terms, code), max(0, len(terms) - 1))
        known = terms[place] == code if len(terms) else np.zeros(len(code), bool)
        code, row = place[known], row[known]
    order = np.lexsort((code, row))
    code, row = code[order], row[order]
    start = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (row[1:] != row[:-1]))) if len(code) else np.zeros(0, np.int64)
    return row[start], code[start], np.diff(start, append=len(code))


def _labelled_terms(batches):
    """(term, toxic, other): labelled texts with each term."""
    for part in slices(batches):
        row, code, _ = _by_text(split_words(part.column("text"), lower=True, between=NO_TERM))
        term, place = np.unique(code, return_inverse=True)
        toxic = part.column("toxic").to_numpy(zero_copy_only=False)[row]
        counts = [pa.array(np.bincount(place, x, len(term)).astype(np.int64)) for x in (toxic == 1, toxic == 0)]
        yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), *counts], ["term", "toxic", "other"])


def telling_terms(examples: DataFrame, sizes: tuple[int, int], evidence: float = 25.0, lift: float = 2.0, most: int = 2_000) -> np.ndarray:
    """Codes of the terms that occur in toxic examples too often for chance, ascending.

    ``sizes`` are the numbers of other and toxic examples. A term needs a log-likelihood ratio of ``evidence`` and ``lift`` times the
    toxic share of all examples; if there are more than ``most``, those with the greatest ratios are taken.
    """
    counts = examples.mapInArrow(_labelled_terms, "term bigint, toxic bigint, other bigint").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    other, toxic = sizes
    a, b, share = F.col("a"), F.col("b"), toxic / max(1, toxic + other)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    with_term = part(a, (a + b) * share) + part(b, (a + b) * (1 - share))
    rest = toxic + other - a - b
    without = part(toxic - a, rest * share) + part(other - b, rest * (1 - share))
    found = counts.where(a > lift * share * (a + b)).withColumn("ratio", 2 * (with_term + without)).where(F.col("ratio") >= evidence)
    terms = found.orderBy(F.desc("ratio"), "term").limit(most).toArrow()["term"].to_numpy()
    return np.sort(terms.view(np.uint64))


def _frequencies(shared):
    """Texts with each term, by its place; at -1, all texts."""

    def found(batches):
        terms = shared.value
        counts = np.zeros(len(terms) + 1, np.int64)
        for part in slices(batches):
            _, place, _ = _by_text(split_words(part.column("text"), lower=True, between=NO_TERM), terms)
            counts[:-1] += np.bincount(place, minlength=len(terms))
            counts[-1] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(terms)), -1)), pa.array(counts)], ["place", "df"])

    return found


def _weights(place: np.ndarray, tf: np.ndarray, row: np.ndarray, rows: int, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights, each row of length 1."""
    weight = (1 + np.log(tf)) * idf[place]
    return weight / np.sqrt(np.bincount(row, weight**2, rows))[row]


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 5_000) -> Examples:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) calls toxic (1) or not (0).

    About ``per_label`` labels of either kind at most are used, picked by a hash of the id; term frequencies count all of ``docs``.
    Null ids, texts and labels teach nothing; repeated rows count each time. Without examples of both
    kinds there are no telling terms, and every text gets the same score.
    """
    sc = docs.sparkSession.sparkContext
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = {x: min(1.0, per_label / totals.get(x, 1)) for x in (0, 1)}
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    # The sample has a bounded size, so it is sent to the texts and these stay where they are.
    examples = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(labels.where(picked)), "doc_id").persist()
    texts = examples.select("text", "toxic").distinct()  # copies of a text are no further evidence for its words
    found = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    sizes = found.get(0, 0), found.get(1, 0)
    terms = telling_terms(texts, sizes) if all(sizes) else np.zeros(0, np.uint64)
    df = dict(docs.select("text").mapInArrow(_frequencies(sc.broadcast(terms)), "place bigint, df bigint").groupBy("place").agg(F.sum("df")).collect())
    idf = np.log((1 + df.pop(-1, 0)) / np.array([df.get(i, 0) + 0.5 for i in range(len(terms))]))

    def vectors(batches):
        for part in slices(batches):
            row, place, tf = _by_text(split_words(part.column("text"), lower=True, between=NO_TERM), terms)
            ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (place, tf)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), *lists], ["doc_id", "toxic", "places", "tfs"])

    rows = examples.select("doc_id", "toxic", "text").mapInArrow(vectors, "doc_id bigint, toxic int, places array<int>, tfs array<int>")
    kinds = rows.groupBy("places", "tfs").agg(F.min("doc_id").alias("doc"), F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("places", "tfs").toPandas()
    examples.unpersist()
    toxic, other = kinds["toxic"].to_numpy(float) / share[1], (kinds["n"] - kinds["toxic"]).to_numpy(float) / share[0]
    votes, any_term = toxic + other, kinds["places"].map(len).to_numpy(int) > 0
    blank = float((toxic[~any_term].sum() + toxic.sum() / max(1, votes.sum())) / (votes[~any_term].sum() + 1))
    kinds = kinds[any_term]
    sizes = kinds["places"].map(len).to_numpy(int)
    example = np.repeat(np.arange(len(kinds)), sizes)
    place, tf = (np.concatenate([*kinds[c], np.zeros(0, int)]).astype(int) for c in ("places", "tfs"))
    weight = _weights(place, tf, example, len(kinds), idf)
    order = np.lexsort((example, place))
    place, example, weight = place[order], example[order], weight[order]
    blocks = len(kinds) // BLOCK + 1
    start = np.searchsorted(place * blocks + example // BLOCK, np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1))
    greatest = np.zeros((len(terms), blocks))
    np.maximum.at(greatest, (place, example // BLOCK), weight)
    return Examples(terms, idf, example, weight, start, greatest, votes[any_term], toxic[any_term], kinds["doc"].to_numpy(), blank)


def score_texts(docs: DataFrame, examples: Examples, k: int = 25, doubt: float = 1.0) -> DataFrame:
    """Replace ``text`` by ``score``, how likely it is toxic, and ``evidence``, the three nearest examples.

    The ``k`` nearest vectors vote with the squares of their similarities, as often as texts had them. ``doubt`` votes for the
    share of toxic texts among those without telling terms. That is also the score of texts without any, empty and null ones included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)  # bounded by the size of the sample
    rest = docs.drop("score", "evidence", "text")
    schema = rest.withColumns({"score": F.lit(None).cast("double"), "evidence": F.array().cast(EVIDENCE)}).schema

    def found(batches):
        known = shared.value
        for part in slices(batches):
            row, place, tf = _by_text(split_words(part.column("text"), lower=True, between=NO_TERM), known.terms)
            weight = _weights(place, tf, row, part.num_rows, known.idf)
            score, evidence = np.full(part.num_rows, known.blank), [[]] * part.num_rows
            ends = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(row))
            for a, b in zip(ends, ends[1:]):
                near, cosine = known.nearest(place[a:b], weight[a:b], k)
                votes = cosine**2
                score[row[a]] = (votes @ known.toxic[near] + doubt * known.blank) / (votes @ known.votes[near] + doubt)
                best = np.lexsort((known.doc[near], -cosine))[:3]
                toxic = known.toxic[near] / known.votes[near]
                evidence[row[a]] = [{"doc_id": int(known.doc[near[i]]), "similarity": float(cosine[i]), "toxic": float(toxic[i])} for i in best]
            more = [pa.array(score), pa.array(evidence, EVIDENCE_TYPE)]
            yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, *more], schema.names)

    return docs.select(*rest.columns, "text").mapInArrow(found, schema)


EVIDENCE_TYPE = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.float64())]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learnt from four fifths of the labels; the other documents are marked held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    examples = fit(docs, read_table(spark, root, "labels").where(~held_out))
    found = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), examples)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
