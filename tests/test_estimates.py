"""Estimates stay within their stated error of brute-force answers; the classifier meets its bar."""

import duckdb
import pytest

from clickguard.plans import estimates

ITEM = "CASE WHEN regexp_full_match(trim(item_id), '-?[0-9]+') THEN TRY_CAST(trim(item_id) AS BIGINT) END"


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in ("view_log", "review_log", "review_labels"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return c


def test_approx_top_items(spark, sf001, con):
    exact = dict(con.sql(f"SELECT {ITEM}, count(*) FROM view_log WHERE {ITEM} IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    top = estimates.approx_top_items(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert all(abs(r.views_est - exact[r.item_id]) <= 0.001 * n for r in top)
    assert {i for i, c in exact.items() if c > c10 + 0.002 * n} <= {r.item_id for r in top}


def test_approx_distinct_ips(spark, sf001, con):
    exact = dict(
        con.sql(f"SELECT {ITEM}, count(DISTINCT ip) FROM view_log WHERE {ITEM} IS NOT NULL AND ip IS NOT NULL GROUP BY 1").fetchall()
    )
    est = {r.item_id: r.ips_est for r in estimates.approx_distinct_ips_per_item(spark, sf001).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[i] - c) / c for i, c in exact.items()]
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)
    assert max(errs) <= 0.2


def test_rate_quantiles(spark, sf001, con):
    counts = sorted(c for (c,) in con.sql("SELECT count(*) FROM view_log WHERE ip IS NOT NULL GROUP BY ip").fetchall())
    m = len(counts)
    rows = estimates.approx_ip_rate_quantiles(spark, sf001).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r.views in counts
        assert sum(c <= r.views for c in counts) >= (r.quantile - 0.01) * m
        assert sum(c >= r.views for c in counts) >= (1 - r.quantile - 0.01) * m


def test_spam_classifier_quality(spark, sf001, con):
    rows = estimates.train_spam_classifier(spark, sf001).collect()
    assert len(rows) == con.sql("SELECT count(DISTINCT record_id) FROM review_log").fetchall()[0][0]
    assert all(0.0 <= r.spam_score <= 1.0 and r.is_spam == (r.spam_score >= 0.5) for r in rows)
    labels = dict(con.sql("SELECT record_id, is_spam FROM review_labels").fetchall())
    scored = [(r.spam_score, r.is_spam, labels[r.record_id]) for r in rows if r.record_id in labels]
    tp = sum(1 for _, p, y in scored if p and y)
    fp = sum(1 for _, p, y in scored if p and not y)
    fn = sum(1 for _, p, y in scored if not p and y)
    assert tp / (tp + fp) >= 0.8 and tp / (tp + fn) >= 0.8
    pos = [s for s, _, y in scored if y]
    neg = [s for s, _, y in scored if not y]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.9


def test_spam_classifier_generalises_to_held_out_labels(spark, sf001):
    from pyspark.sql import functions as F

    from clickguard.operators import classifier
    from clickguard.sources.tables import read_table

    reviews = read_table(spark, sf001, "review_log")
    labels = read_table(spark, sf001, "review_labels")
    held_out = F.pmod(F.xxhash64("record_id"), F.lit(5)) == 0
    model = classifier.fit_spam_model(reviews, labels.where(~held_out))
    test_labels = {r.record_id: r.is_spam for r in labels.where(held_out).collect()}
    scored = [
        (r.spam_score, r.is_spam, test_labels[r.record_id])
        for r in classifier.score_reviews(model, reviews).collect()
        if r.record_id in test_labels
    ]
    assert len(scored) == len(test_labels) > 50
    tp = sum(1 for _, p, y in scored if p and y)
    fp = sum(1 for _, p, y in scored if p and not y)
    fn = sum(1 for _, p, y in scored if not p and y)
    assert tp / (tp + fp) >= 0.8 and tp / (tp + fn) >= 0.8
    pos = [s for s, _, y in scored if y]
    neg = [s for s, _, y in scored if not y]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.9
