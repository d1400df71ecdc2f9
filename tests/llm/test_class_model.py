"""Counts and word-frequency scores against a plain version, on made-up texts with odd rows; and whole scores from the classes found."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickguard.llm import class_model
from tests.llm.helpers import odd_texts, words


def plain_base(rows, learn):
    taught = [[*words(t, lower=True), None] for i, t in rows if learn(i)]
    counts = Counter(w for text in taught for w in text)
    total = sum(counts.values())
    found = []
    for i, t in rows:
        tokens = [*words(t, lower=True), None]
        score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        found.append((i or 0, len(tokens), sum(counts[w] > 0 for w in tokens), total, score))
    return sorted(found)


@pytest.mark.parametrize("frequent", [1 << 17, 30, 1])
def test_counts_and_base_scores(spark, frequent):
    rows = odd_texts() + [(30_000, "Only here"), (30_001, "only HERE"), (None, "w1 w2"), (20, odd_texts()[7][1])]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id bigint, text string, score string").repartition(3)
    learn = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 != 0
    found = class_model.score_texts(df, learn, frequent=frequent, classes=6, passes=2).collect()
    expected = plain_base(rows, lambda i: zlib.crc32(str("" if i is None else i).encode()) % 10 != 0)
    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert [g[4] for g in got] == pytest.approx([e[4] for e in expected], rel=1e-9)
    assert all(r.score < 0 and math.isfinite(r.score) and r.perplexity > 1 for r in found)


def test_probabilities_of_all_next_words_sum_to_one(spark):
    """Texts of one word, each word once: their probabilities add up, but for what is set aside for unseen words."""
    names = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(names[i % 40 :] + names[: i % 40])) for i in range(200)] + [(1000 + i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    for frequent in (100, 10):
        found = class_model.score_texts(df, F.col("doc_id") < 1000, frequent=frequent, classes=6).where("doc_id >= 1000").collect()
        nexts = class_model.score_texts(df.union(spark.createDataFrame([(5000, "")], df.schema)), F.col("doc_id") < 1000, frequent=frequent, classes=6)
        end_first = nexts.where("doc_id = 5000").first().score
        assert 0 < sum(10**r.score for r in found) + 10**end_first <= 1


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in class_model.score_texts(df, F.lit(False)).collect()}
    assert (found[1].n_tokens, found[1].n_known, found[1].train_tokens, found[2].n_tokens) == (3, 0, 0, 1)
    assert class_model.score_texts(df.limit(0), F.lit(True)).count() == 0
