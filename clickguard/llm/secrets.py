"""Credentials in texts: wide patterns find candidates, a random forest removes false positives.

Most long strings with digits are harmless: card numbers, ids, checksums, odd
words. The forest judges a candidate by its length, how unlike ordinary words
its characters follow each other, how much of it dictionary words cover, where
the text comes from, and the words beside it. What is stored between steps are places in
texts, never the credentials themselves.
"""

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.finding_examples import Example, made_up_findings
from clickguard.llm.scratch import Scratch
from clickguard.llm.words import LOWER, slices, text_bytes
from clickguard.sources.tables import read_table

# Names that credentials are assigned to, and words that mark examples.
CREDENTIAL_NAME = "token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!or(?!i))|bearer|credential"
NAME_PARTS = ("token", "secret", "passw", "pwd", "key", "auth", "bearer", "credential")  # each name has one of them
EXAMPLE_WORDS = ("example", "sample", "dummy", "test", "placeholder", "xxxx", "changeme")
FEATURES = (
    "length", "entropy", "digit_share", "upper_share", "class_changes", "strangeness", "dictionary_share",
    "name_before", "assigned", "quoted", "example_near", "example_path", "code_path",
)

KINDS = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in map(chr, range(128))])
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{12,}={0,2}(?![A-Za-z0-9+/_-])")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(?:(?!-----)[\s\S])*+-----END [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----")
# A value in quotes after a credential's name, or any that is assigned to one.
NAMED_VALUE = re.compile(
    rf"(?i)(?<![\w-])(?=[\w-]*?(?:{CREDENTIAL_NAME}))[\w-]++[\"'`\])]*+\s*+"
    r"(?:(?:(?::=|=>|[:=])\s*+)?(?:\"([^\"\n]+)\"|'([^'\n]+)'|`([^`\n]+)`)|(?::=|=>|[:=])\s*+(?:(?:bearer|basic)\s++)?([^\s\"'`,;]+))"
)


class Habits(NamedTuple):
    """Common words, and the log probability that one character (of 128) follows another inside words."""

    words: frozenset[str]
    follows: np.ndarray


def _letter_pairs(batches):
    """How often each letter follows each other one, as 128 times the first plus the second."""
    counts = np.zeros(128 * 128, np.int64)
    for part in slices(batches):
        data, begins = text_bytes(part.column("text"))
        data = LOWER[data]
        letter = (data >= ord("a")) & (data <= ord("z"))
        beside = letter[:-1] & letter[1:]
        edges = begins[1:-1]
        beside[edges[(edges > 0) & (edges < len(data))] - 1] = False
        at = np.flatnonzero(beside)
        counts += np.bincount(data[at].astype(np.int64) * 128 + data[at + 1], minlength=len(counts))
    pair = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int32()), pa.array(counts[pair])], ["pair", "n"])


def learn_habits(docs: DataFrame, rarest: float = 1e-6) -> Habits:
    """Count words and letter pairs of all texts.

    A common word stands alone, not inside a longer string, occurs more than once and makes up the
    share ``rarest`` of all words or more. So there are 1 / ``rarest`` of them at most, however many texts there are.
    """
    texts = docs.where("text is not null").select("text")
    alone = F.regexp_extract_all(F.lower("text"), F.lit("(?<![a-z0-9+/_.-])[a-z]{3,}+(?![a-z0-9+/_-])"), F.lit(0))
    counts = texts.select(F.explode(alone).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where("n > 1").persist()
    least = rarest * (counts.agg(F.sum("n")).first()[0] or 0)
    words = frozenset(counts.where(F.col("n") >= least).select("word").toArrow()["word"].to_pylist())
    counts.unpersist()
    follows = np.full(128 * 128, 0.5)
    for pair, n in texts.mapInArrow(_letter_pairs, "pair int, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        follows[pair] += n
    follows = follows.reshape(128, 128)
    return Habits(words, np.log(follows / follows.sum(1, keepdims=True)))


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of everything that may be a credential; of those that overlap, the one that starts first, or the longer."""
    small = text.lower()
    named = any(part in small for part in NAME_PARTS)  # most texts have none, and the search for them is slow
    patterns = (KEY_BLOCK, NAMED_VALUE, LONG_RUN) if named else (LONG_RUN,)
    found = [m.span(m.lastindex or 0) for pattern in patterns for m in pattern.finditer(text)]
    spans, end = [], 0
    for a, b in sorted(found, key=lambda x: (x[0], -x[1])):
        if a >= end:
            spans.append((a, b))
            end = b
    return spans


def features(text: str, start: int, end: int, path: str, habits: Habits) -> list[float]:
    """Numbers for the forest, in the order of ``FEATURES``. The first line of a private-key block names what follows."""
    value, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 40]
    codes = np.frombuffer(value.encode(), np.uint8)
    shares = np.bincount(codes) / len(codes)
    shares = shares[shares > 0]
    kinds = KINDS[np.frombuffer(value.encode("ascii", "replace"), np.uint8)]
    small = np.frombuffer(value.lower().encode("ascii", "replace"), np.uint8)
    block = value.startswith("-----BEGIN")
    parts = re.findall("[a-z]{3,}", value.lower())
    near, path = (before + " " + after).lower(), path.lower()
    names = re.findall(r"[\w-]+", before.lower())[-2:]
    return [
        float(len(value)),
        float(-(shares * np.log2(shares)).sum()),
        float(np.count_nonzero(kinds == 0) / len(kinds)),
        float(np.count_nonzero(kinds == 2) / len(kinds)),
        float((kinds[1:] != kinds[:-1]).sum() / max(1, len(kinds) - 1)),
        float(-habits.follows[small[:-1], small[1:]].sum() / max(1, len(small) - 1)),
        sum(len(p) for p in parts if p in habits.words) / len(value),
        float(block or any(re.search(CREDENTIAL_NAME, name) for name in names)),
        float(block or bool(re.search(r"[=:]\s*[\"'`]?$", before))),
        float(before[-1:] in "\"'`" and before != "" and after[:1] in "\"'`" and after != ""),
        float(any(w in near for w in EXAMPLE_WORDS)),
        float(any(w in path for w in EXAMPLE_WORDS)),
        float(bool(re.search(r"\.(py|js|java|go|rb|sh|env|ya?ml|json|conf|ini|tf)$", path))),
    ]


CANDIDATES = "doc_id bigint, text_key bigint, start int, length int, features array<double>"


def find_candidates(docs: DataFrame, habits: Habits, digests: bool = False) -> DataFrame:
    """(doc_id, text_key, start, length, features) for each candidate in ``text``; ``start`` and ``length`` count characters.

    ``path``, where a text comes from, is null if unknown. ``text_key`` is a hash of the text, which tells rows with the same doc_id apart.
    ``digests`` adds ``value_sha256``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(habits)
    schema = CANDIDATES + ", value_sha256 string" * digests

    def found(batches):
        known = shared.value
        for part in slices(batches):
            rows = []
            for doc_id, key, text, path in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "path")), strict=True):
                for start, end in candidate_spans(text or ""):
                    digest = [hashlib.sha256(text[start:end].encode()).hexdigest()] if digests else []
                    rows.append((doc_id, key, start, end - start, features(text, start, end, path or "", known), *digest))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.string()][: 5 + digests]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "length", "features", "value_sha256"][: 5 + digests])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text", F.col("path").cast("string"))
    return docs.mapInArrow(found, schema)


def label_examples(spark: SparkSession, examples: list[Example], habits: Habits) -> DataFrame:
    """(features, label) of the candidates that a scan finds where the examples' values stand."""
    rows = [(i, x.text, x.path, x.start, x.end, float(x.label)) for i, x in enumerate(examples)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, path string, first int, last int, label double")
    places = docs.select("doc_id", "first", "last", "label")
    found = find_candidates(docs.repartition(8), habits).join(F.broadcast(places), "doc_id")
    return found.where("start < last and start + length > first").select("features", "label")


def train_forest(labelled: DataFrame, most: int = 50_000, trees: int = 30, seed: int = 7) -> RandomForestClassificationModel:
    """Fit on findings with ``features`` and ``label`` (1 or 0, both must occur), at most about ``most`` of each label, picked by a hash."""
    labelled = labelled.where("label is not null")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, most / sizes[1.0]).otherwise(most / sizes[0.0])
    picked = labelled.where(F.pmod(F.xxhash64("features"), F.lit(1_000_000)) < share * 1_000_000)
    rows = picked.select(array_to_vector("features").alias("vector"), "label")
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=8, seed=seed)
    return forest.fit(rows)


def judge(candidates: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """Add ``probability`` of a real credential."""
    judged = forest.transform(candidates.drop("probability").withColumn("vector", array_to_vector("features")))
    return judged.select(*(c for c in candidates.columns if c != "probability"), vector_to_array("probability")[1].alias("probability"))


def scan(docs: DataFrame, scratch: Scratch, labelled: DataFrame | None = None, digests: bool = False) -> DataFrame:
    """All candidates of ``docs`` (doc_id, text, path) with ``probability``.

    The forest learns from made-up findings, and from ``labelled`` ones (features, label) if reviewers have
    any. Null and empty texts have no candidates; repeated rows repeat theirs.
    """
    habits = learn_habits(docs)
    examples = label_examples(docs.sparkSession, made_up_findings(sorted(habits.words)), habits)
    if labelled is not None:
        examples = examples.union(labelled.select("features", F.col("label").cast("double")))
    return judge(scratch.keep(find_candidates(docs, habits, digests)), train_forest(examples))


def redact(docs: DataFrame, path: str = "source", least: float = 0.5, mark: str = "<secret>") -> DataFrame:
    """``docs`` with every confirmed credential in ``text`` replaced by ``mark``; all rows and columns stay.

    Values of 12 characters or more are replaced wherever the text repeats them, shorter ones, which may also be
    parts of ordinary words, where they were found.
    ``n_chars``, if there is one, is the new length.
    """
    scratch = Scratch(docs.sparkSession, "redact")
    found = scan(docs.select("doc_id", "text", F.col(path).alias("path")), scratch).where(F.col("probability") >= least)
    places = found.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_set(F.struct("start", "length")).alias("_places"))
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    rows = docs.join(places, same, "left")

    def without(text, x):  # from the last to the first, so that starts stay right
        return F.concat(F.substring(text, F.lit(1), x["start"]), F.lit(mark), F.substring(text, x["start"] + x["length"] + 1, F.length(text)))

    values = F.transform(F.filter("_places", lambda x: x["length"] >= 12), lambda x: F.substring(F.col("text"), x["start"] + 1, x["length"]))
    once = F.aggregate(F.sort_array("_places", asc=False), F.col("text"), without)
    clean = F.aggregate(F.sort_array(F.array_distinct(values), asc=False), once, lambda text, value: F.replace(text, value, F.lit(mark)))
    rows = rows.withColumn("text", F.when(F.col("_places").isNotNull(), clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_places").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate credential in the documents, judged; the value itself is given as a digest only."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.col("source").alias("path"))
    scratch = Scratch(spark, "secrets")
    found = scan(docs, scratch, digests=True)
    return scratch.result(
        found.select(
            "doc_id", "start", "length", "value_sha256", "probability", (F.col("probability") >= 0.5).alias("is_secret")
        )
    )
