"""Reviews with and without a view before them. All records are made up."""

import random

from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.operators import reviewers
from clickguard.operators.parse import parse_reviews, parse_views
from clickguard.sources.tables import stream_parquet
from clickguard.streaming import jobs
from clickguard.streaming.sinks import run_to_end
from tests.helpers import views_frame

WEEK = 7 * 86400
T0 = 1_793_500_000


def reviews_at(spark, rows):
    """Landed reviews from ``(ip, item_id, epoch)`` tuples."""
    wire = views_frame(spark, [(ip, item, "mobile", epoch) for ip, item, epoch in rows])
    return wire.select("*", *[F.lit("5").alias(c) for c in ("review_title", "review_text", "stars")])


def views_at(spark, rows):
    return views_frame(spark, [(ip, item, "mobile", epoch) for ip, item, epoch in rows])


def marks(df):
    return {r.record_id: (r.last_view_s, r.viewed) for r in df.collect()}


def marked(reviews, views):
    reviews, views = parse_reviews(reviews), parse_views(views)
    return reviewers.mark_viewed(reviews, reviewers.activity(reviews, views))


def plain_marks(reviews, views):
    out = {}
    for i, (ip, item, epoch) in enumerate(reviews):
        if None in (ip, item, epoch):
            out[i] = (None, None)
            continue
        times = [t for a, b, t in views if (a, b) == (ip, item) and t is not None and epoch - WEEK <= t <= epoch]
        out[i] = (max(times, default=None), bool(times))
    return out


def test_both_ends_of_the_week_count(spark):
    reviews = [("a", 1, T0), ("b", 1, T0), ("c", 1, T0), ("d", 1, T0), ("e", 1, T0), (None, 1, T0), ("a", None, T0), ("a", 1, None)]
    views = [("a", 1, T0), ("b", 1, T0 - WEEK), ("c", 1, T0 - WEEK - 1), ("d", 1, T0 + 1), ("e", 2, T0), (None, 1, T0), ("a", None, T0)]
    none, open_ = (None, False), (None, None)
    assert marks(marked(reviews_at(spark, reviews), views_at(spark, views))) == {
        0: (T0, True), 1: (T0 - WEEK, True), 2: none, 3: none, 4: none, 5: open_, 6: open_, 7: open_,
    }


def random_rows(n, seed):
    """A hot address, few items, and times close to where weeks meet."""
    r = random.Random(seed)
    edge = T0 - T0 % WEEK
    near = [edge + k * WEEK + d for k in range(-2, 3) for d in (-1, 0, 1)]
    anywhere = range(edge - 2 * WEEK, edge + 2 * WEEK)
    times = [lambda: r.choice(near), lambda: r.choice(anywhere), lambda: r.choice(near), lambda: None]
    return [(r.choice(["hot", "hot", "x", "y", None]), r.choice([1, 2, 3, None]), r.choice(times)()) for _ in range(n)]


def test_equals_a_plain_loop(spark):
    reviews, views = random_rows(200, 1), random_rows(60, 2)
    expected = plain_marks(reviews, views)
    assert {v for _, v in expected.values()} == {True, False, None}
    assert marks(marked(reviews_at(spark, reviews), views_at(spark, views))) == expected
    assert marks(marked(reviews_at(spark, reviews), views_at(spark, views * 2))) == expected


def test_streams_equal_the_batch_across_a_restart_whichever_log_comes_first(spark, scratch):
    reviews, views = random_rows(80, 3), random_rows(60, 4)
    review_rows, view_rows = reviews_at(spark, reviews), views_at(spark, views)

    def run():
        streams = stream_parquet(spark, f"{scratch}/r", schemas.REVIEW_WIRE), stream_parquet(spark, f"{scratch}/v", schemas.VIEW_WIRE)
        run_to_end(*jobs.stream_viewed_reviews(*streams, f"{scratch}/out", f"{scratch}/ck"))

    review_rows.where("record_id < 50").write.parquet(f"{scratch}/r")
    view_rows.where("record_id < 20").write.parquet(f"{scratch}/v")
    run()
    view_rows.where("record_id >= 20").write.mode("append").parquet(f"{scratch}/v")
    run()
    review_rows.where("record_id >= 40").write.mode("append").parquet(f"{scratch}/r")  # ten records come again
    run()
    got = jobs.read_viewed_reviews(spark, f"{scratch}/out")
    assert got.count() == len(reviews)
    assert marks(got) == plain_marks(reviews, views)
