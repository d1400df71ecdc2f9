"""Brown's class-based bigram model: words follow each other by class.

The probability of a word is that of its class after the class before it, times
that of the word within its class. Exchange clustering finds the classes: all words are
moved to where they make the corpus likelier, again and again.

The most frequent words and their classes are sent to every task. All other words have one row each, with
all their places in the texts and the frequent words beside them. From these a task finds such a word's class
whenever it needs it, so it isn't stored or joined between passes.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.language import remainder
from clickguard.llm.scratch import Scratch
from clickguard.llm.words import mix, slices, split_words
from clickguard.sources.tables import read_table

BLOCK = 1024  # words whose class counts are summed together
DELTA = 0.1
RARE = "code bigint, row array<bigint>, learn array<boolean>, at array<int>, before array<int>, after array<int>"
CLASSED = "_row bigint, learn boolean, at int, before int, after int, of int, n bigint"


class Classes(NamedTuple):
    """Classes of the frequent words by rank, last that of a text's end; and how much likelier than by chance classes follow each other.

    ``gains`` has a row for each class before a word, then one for each class after it, and last zeros for a neighbour that isn't frequent.
    The last two of ``classes`` are ``end`` and ``unseen``, the class of words that no text taught.
    """

    of: np.ndarray
    gains: np.ndarray
    classes: int

    @property
    def end(self) -> int:
        return self.classes - 2

    @property
    def unseen(self) -> int:
        return self.classes - 1

    def beside(self, places: np.ndarray) -> np.ndarray:
        """Classes of neighbours given by rank; -1 stays -1."""
        return np.where(places >= 0, self.of[places], -1)


def _word_counts(batches):
    def summed(parts):
        code, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n, pa.int64())], ["code", "n"])

    parts, n = [], 0
    for part in slices(batches):
        parts.append(split_words(part.column("text"), lower=True).code)
        n += len(parts[-1])
        if n >= 4_000_000:
            yield summed(parts)
            parts, n = [], 0
    if n:
        yield summed(parts)


def _places(docs: DataFrame, code: np.ndarray) -> DataFrame:
    """``text`` as ``_places``, the rank of each word in ``code`` (-1: none) and last the end's, and ``_others``, the codes of words without one."""
    order = np.argsort(code)
    shared = docs.sparkSession.sparkContext.broadcast((code[order], order.astype(np.int32)))
    rest = docs.drop("text")

    def placed(batches):
        code, rank = shared.value
        for part in slices(batches):
            words = split_words(part.column("text"), lower=True)
            at = np.minimum(np.searchsorted(code, words.code), max(0, len(code) - 1))
            place = np.where(code[at] == words.code, rank[at], -1).astype(np.int32) if len(code) else np.full(len(words.code), -1, np.int32)
            bounds = list(zip(words.first, words.first[1:]))
            end = np.int32(len(code)).tobytes()
            more = [pa.array([place[a:b].tobytes() + end for a, b in bounds], pa.binary())]
            more.append(pa.array([words.code[a:b][place[a:b] < 0].tobytes() for a, b in bounds], pa.binary()))
            kept = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *more], [*kept.schema.names, "_places", "_others"])

    empty = F.lit(None).cast("binary")
    return docs.mapInArrow(placed, rest.withColumns({"_places": empty, "_others": empty}).schema)


def _stream(part: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens: place, place of the one before, row."""
    place = np.frombuffer(b"".join(part.column("_places").to_pylist()), np.int32).astype(np.int64)
    sizes = pc.binary_length(part.column("_places")).to_numpy(zero_copy_only=False) // 4
    return place, np.append(end, place[:-1]), np.repeat(np.arange(part.num_rows), sizes)


def _rare_words(placed: DataFrame, end: int) -> DataFrame:
    """One row for each word without a place: where it stands, and the places of its neighbours (-1: none).

    Such a word is rarer than all frequent ones, so its row has a bounded size.
    """

    def found(batches):
        for part in slices(batches, "_places"):
            place, before, row = _stream(part, end)
            at = np.flatnonzero(place < 0)
            after = place[at + 1]  # a text's last token is its end, which has a place
            lonely = (before[at] < 0) | (after < 0)
            code = np.frombuffer(b"".join(part.column("_others").to_pylist()), np.int64)
            columns = [pa.array(code), *(part.column(c).take(pa.array(row[at])) for c in ("_row", "_learn"))]
            columns += [pa.array(x.astype(np.int32)) for x in (np.where(lonely, at, 0), before[at], after)]
            yield pa.RecordBatch.from_arrays(columns, ["code", "row", "learn", "at", "before", "after"])

    def grouped(batches):
        def lists(table):
            code = table["code"].to_numpy()
            start = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
            ends = pa.array(np.append(start, len(code)), pa.int32())
            rest = [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in table.column_names[1:]]
            return pa.RecordBatch.from_arrays([pa.array(code[start]), *rest], table.column_names)

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            code = waiting["code"].to_numpy()
            if len(code) and code[0] != code[-1]:  # the last word may go on in the next batch
                cut = int(np.searchsorted(code, code[-1]))
                yield lists(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield lists(waiting)

    places = placed.select("_row", "_learn", "_places", "_others").mapInArrow(found, "code bigint, row bigint, learn boolean, at int, before int, after int")
    return places.repartition("code").sortWithinPartitions("code").mapInArrow(grouped, RARE)


def _rare_classes(part: pa.RecordBatch, known: Classes) -> tuple[np.ndarray, np.ndarray]:
    """The class that fits the learnt neighbours of each rare word best, and how often it was learnt."""
    learn, before, after = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("learn", "before", "after"))
    start = np.append(0, np.cumsum(pc.list_value_length(part.column("learn")).to_numpy()))[:-1]
    right = np.where(after >= 0, known.beside(after) + known.classes, -1)
    fit = (known.gains[known.beside(before)] + known.gains[right]) * learn[:, None]
    fit, n = np.add.reduceat(fit, start), np.add.reduceat(learn.astype(np.int64), start)
    any_class = mix(part.column("code").to_numpy().view(np.uint64)) % np.uint64(known.classes - 2)
    return np.where(n == 0, known.unseen, np.where(fit.any(1), fit.argmax(1), any_class.astype(np.int64))), n


def _neighbour_counts(placed: DataFrame, rare: DataFrame | None, known: Classes) -> DataFrame:
    """(block, counts): per frequent word the classes before (first half) and after it; block -1 has the transitions between classes."""
    shared = placed.sparkSession.sparkContext.broadcast(known)
    width, n_words = 2 * known.classes, len(known.of) - 1

    def blocks(seen, pairs):
        found = [seen[i : i + BLOCK * width].tobytes() for i in range(0, n_words * width, BLOCK * width)]
        data = [pairs.tobytes(), *(pa.compress(b, "zstd", asbytes=True) for b in found)]
        return pa.RecordBatch.from_arrays([pa.array(range(-1, len(found)), pa.int32()), pa.array(data, pa.binary())], ["block", "counts"])

    def count(seen, pairs, before, after, of_before, of_after):
        """Count transitions; a place of -1 is a rare word, which has no row in ``seen``."""
        pairs += np.bincount(of_before * known.classes + of_after, minlength=len(pairs))
        np.add.at(seen, (after * width + of_before)[after >= 0], 1)
        np.add.at(seen, (before * width + known.classes + of_after)[before >= 0], 1)

    def among_frequent(batches):
        known = shared.value
        seen, pairs = np.zeros((n_words + 1) * width, np.int32), np.zeros(known.classes**2, np.int64)
        for part in slices(batches, "_places"):
            place, before, _ = _stream(part, n_words)
            both = (place >= 0) & (before >= 0)
            place, before = place[both], before[both]
            count(seen, pairs, before, place, known.of[before], known.of[place])
        yield blocks(seen, pairs)

    def beside_rare(batches):
        known = shared.value
        seen, pairs = np.zeros((n_words + 1) * width, np.int32), np.zeros(known.classes**2, np.int64)
        for part in batches:
            if not part.num_rows:
                continue
            of = _rare_classes(part, known)[0][pc.list_parent_indices(part.column("learn")).to_numpy()]
            learn, before, after = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("learn", "before", "after"))
            for at, left in ((learn & (before >= 0), True), (learn & (after >= 0), False)):
                place, own = (before if left else after)[at].astype(np.int64), of[at]
                none = np.full(len(own), -1)
                count(seen, pairs, *((place, none, known.of[place], own) if left else (none, place, own, known.of[place])))
        yield blocks(seen, pairs)

    def summed(parts: pd.DataFrame) -> pd.DataFrame:
        block = int(parts["block"].iloc[0])
        size = 4 * width * min(BLOCK, n_words + 1 - block * BLOCK)
        total = 0
        for data in parts["counts"]:
            total = total + (np.frombuffer(data, np.int64) if block < 0 else np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.int32).astype(np.int64))
        return pd.DataFrame({"block": [block], "counts": [total.tobytes()]})

    counts = placed.select("_places").mapInArrow(among_frequent, "block int, counts binary")
    if rare is not None:
        counts = counts.union(rare.select("code", "learn", "before", "after").mapInArrow(beside_rare, "block int, counts binary"))
    return counts.groupBy("block").applyInPandas(summed, "block int, counts binary")


def _transitions(known: Classes):
    """(a, b, n): how often the classes of frequent words follow each other."""

    def found(batches):
        pairs = np.zeros(known.classes**2, np.int64)
        for part in slices(batches, "_places"):
            place, before, _ = _stream(part, len(known.of) - 1)
            both = (place >= 0) & (before >= 0)
            pairs += np.bincount(known.of[before[both]] * known.classes + known.of[place[both]], minlength=len(pairs))
        a, b = np.divmod(np.arange(len(pairs)), known.classes)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(pairs)], ["a", "b", "n"])

    return found


def _gains(pairs: np.ndarray) -> np.ndarray:
    steps = np.log((pairs + DELTA) / ((pairs.sum(0) + 1) * (pairs.sum(1, keepdims=True) + 1)) * (pairs.sum() + 1))
    return np.concatenate([steps, steps.T, np.zeros((1, len(steps)))])[:, : len(steps) - 2]


def cluster(placed: DataFrame, rare: DataFrame, frequent: int, scratch: Scratch, classes: int = 32, passes: int = 4) -> Classes:
    """Exchange clustering of all words. A pass reads all texts once; the driver gets the counts between classes and each frequent word's class.

    In the first half of the passes the frequent words are alone: rare ones, whose classes follow from theirs, would keep them where they started.
    """
    start = np.append(np.arange(frequent) % (classes - 2), classes - 2)
    known = Classes(start, np.zeros((2 * classes + 1, classes - 2)), classes)
    for step in range(passes):
        counts = scratch.keep(_neighbour_counts(placed, rare if 2 * step >= passes else None, known))
        found = counts.where("block = -1").first()
        if found is None:
            return known
        gains = _gains(np.frombuffer(found["counts"], np.int64).reshape(classes, -1))

        def chosen(parts, gains=gains):
            for part in parts:
                best = [(np.frombuffer(x, np.int64).reshape(-1, 2 * classes) @ gains[:-1]).argmax(1) for x in part["counts"]]
                yield pd.DataFrame({"block": part["block"], "of": [x.astype(np.int32).tobytes() for x in best]})

        rows = sorted(counts.where("block >= 0").mapInPandas(chosen, "block int, of binary").collect())
        best = np.concatenate([np.frombuffer(r["of"], np.int32) for r in rows] or [np.zeros(0, np.int32)])[:frequent]
        moving = np.random.default_rng(step).random(frequent) < 0.7  # not all at once, or they would change places for ever
        known = Classes(np.append(np.where(moving, best, known.of[:-1]), classes - 2), gains, classes)
    return known


def _with_classes(rare: DataFrame, known: Classes) -> DataFrame:
    """All places of rare words, with the classes beside them (-1: another rare word), their own, and how often each was learnt."""

    def found(batches):
        for part in batches:
            if part.num_rows:
                of, n = (pa.array(x[pc.list_parent_indices(part.column("learn")).to_numpy()]) for x in _rare_classes(part, known))
                beside = [pa.array(known.beside(part.column(c).flatten().to_numpy()), pa.int32()) for c in ("before", "after")]
                columns = [*(part.column(c).flatten() for c in ("row", "learn", "at")), *beside, of.cast(pa.int32()), n]
                yield pa.RecordBatch.from_arrays(columns, ["_row", "learn", "at", "before", "after", "of", "n"])

    return rare.mapInArrow(found, CLASSED)


def _rare_pairs(classed: DataFrame) -> DataFrame:
    """(_row, learn, a, b): classes of rare words that stand directly beside each other."""
    first = classed.where("after < 0").select("_row", "learn", F.col("at") + 1, F.col("of").alias("a"), F.lit(None).cast("int").alias("b"))
    second = classed.where("before < 0").select("_row", "learn", "at", F.lit(None), "of")
    return first.union(second).toDF("_row", "learn", "at", "a", "b").groupBy("_row", "learn", "at").agg(F.max("a").alias("a"), F.max("b").alias("b"))


def score_texts(docs: DataFrame, learn: Column, frequent: int = 1 << 17, **clustering) -> DataFrame:
    """Add counts and log10 probabilities of each ``text``, learnt from the rows where ``learn`` holds.

    New columns: n_tokens (words and one end), n_known (seen in learning), train_tokens, base_score (smoothed
    word frequencies), score (the class model) and perplexity; existing ones of these names are replaced. Null texts count as empty, repeated
    rows as often as they occur. If nothing is learnt from, every word is unknown. The ``frequent`` most frequent words, of equally frequent ones those with
    the smaller codes, are sent to the tasks.
    """
    scratch = Scratch(docs.sparkSession, "class_model")
    texts = docs.where(learn).select("text")
    counts = scratch.keep(texts.mapInArrow(_word_counts, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")))
    ends = texts.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = counts.orderBy(F.desc("n"), "code").limit(frequent).toArrow()
    code, count = rows["code"].to_numpy().view(np.uint64), rows["n"].to_numpy()

    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    docs = docs.withColumns({"_row": F.monotonically_increasing_id(), "_learn": F.coalesce(learn, F.lit(False))}).drop(*names)
    placed = scratch.keep(_places(docs, code))
    rare = scratch.keep(_rare_words(placed, len(code)))
    known = cluster(placed.where("_learn"), rare, len(code), scratch, **clustering)
    classed = scratch.keep(_with_classes(rare, known))
    beside = scratch.keep(_rare_pairs(classed))

    pairs = np.zeros((known.classes, known.classes), np.int64)
    for a, b, n in placed.where("_learn").select("_places").mapInArrow(_transitions(known), "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n")).collect():
        pairs[a, b] += n
    taught = classed.where("learn")
    steps = taught.where("before >= 0").select("before", "of").union(taught.where("after >= 0").select("of", "after")).toDF("a", "b")
    for a, b, n in steps.union(beside.where("learn").select("a", "b")).groupBy("a", "b").count().collect():
        pairs[a, b] += n
    pairs[known.unseen] = pairs.sum(0)  # after an unseen word, classes are as likely as anywhere
    size = np.bincount(known.of[:-1], count, known.classes)
    for of, n in taught.groupBy("of").count().collect():
        size[of] += n

    base_all = words + ends + DELTA * (distinct + (ends > 0) + 1)
    steps = np.zeros((known.classes + 1,) * 2)  # the last row and column are for neighbours that are counted elsewhere
    steps[:-1, :-1] = np.log10((pairs + DELTA) / (pairs.sum(1, keepdims=True) + DELTA * len(pairs)))
    size = np.log10(np.maximum(size, 1))
    within = np.append(np.log10(count) - size[known.of[:-1]], 0.0)
    base = np.log10((np.append(count, ends) + DELTA) / base_all)
    shared = docs.sparkSession.sparkContext.broadcast((known.of, within, base))  # bounded by the number of frequent words

    def scored(batches):
        of, within, base = shared.value
        for part in slices(batches, "_places"):
            place, before, row = _stream(part, len(of) - 1)
            n, listed = part.num_rows, place >= 0
            both = listed & (before >= 0)
            score = np.where(listed, within[place], 0.0)
            score[both] += steps[of[before[both]], of[place[both]]]
            more = {
                "n_tokens": pa.array(np.bincount(row, minlength=n)),
                "n_known": pa.array(np.bincount(row[listed & ((place < len(of) - 1) | (ends > 0))], minlength=n)),
                "base_score": pa.array(np.bincount(row, np.where(listed, base[place], 0.0), n)),
                "score": pa.array(np.bincount(row, score, n)),
            }
            rest = part.drop_columns(["_places"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *more.values()], [*rest.schema.names, *more])

    def rare_scored(batches):
        for part in batches:
            before, after, of, n = (part.column(c).to_numpy() for c in ("before", "after", "of", "n"))
            score = steps[before, of] + steps[of, after] + np.where(n > 0, np.log10(np.maximum(n, 1)) - size[of], 0.0)
            columns = [part.column("_row"), pa.array((n > 0).astype(np.int64)), pa.array(np.log10((n + DELTA) / base_all)), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, more.fieldNames())

    def pairs_scored(batches):
        for part in batches:
            score = steps[part.column("a").to_numpy(), part.column("b").to_numpy()]
            none = np.zeros(len(score))
            yield pa.RecordBatch.from_arrays([part.column("_row"), pa.array(none.astype(np.int64)), pa.array(none), pa.array(score)], more.fieldNames())

    types = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    placed = placed.drop("_others", "_learn")
    found = placed.mapInArrow(scored, placed.drop("_places").withColumns({c: F.lit(None).cast(t) for c, t in types.items()}).schema)
    more = docs.sparkSession.createDataFrame([], "_row bigint, _known bigint, _base double, _score double").schema
    rest = classed.select("_row", "before", "after", "of", "n").mapInArrow(rare_scored, more).union(beside.select("_row", "a", "b").mapInArrow(pairs_scored, more))
    rest = rest.groupBy("_row").agg(*(F.sum(c).alias(c) for c in more.fieldNames()[1:]))
    found = found.join(rest, "_row", "left").withColumns(
        {
            "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
            "train_tokens": F.lit(words + ends).cast("bigint"),
            "base_score": F.col("base_score") + F.coalesce("_base", F.lit(0.0)),
            "score": F.col("score") + F.coalesce("_score", F.lit(0.0)),
        }
    )
    found = found.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    return scratch.result(found.select(*(c for c in docs.columns if c not in ("text", "_row", "_learn")), *names))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents; a tenth of them is held out from learning."""
    held_out = remainder("doc_id", 10) == 0
    docs = read_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
