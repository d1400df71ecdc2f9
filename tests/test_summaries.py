"""Summary tables, worked out by hand over a few made-up records."""

import datetime as dt

from clickguard import schemas
from clickguard.operators import parse, summaries
from clickguard.plans.summaries import COPIED_REVIEW_TEXTS_SQL, copied_review_texts
from clickguard.testing import diff, duckdb_rows
from tests.helpers import reviews_frame, views_frame


def test_item_summary_counts_traffic_and_keeps_unseen_items(spark):
    items = spark.createDataFrame([(1, "Lamp", None, "home"), (2, "Rope", None, "garden")], schemas.ITEMS)
    views = views_frame(spark, [("a", 1, "mobile", 10), ("a", 1, "mobile", 11), (None, 1, "tv", 12), ("b", 9, "tv", 12), ("b", None, "tv", 1)])
    reviews = reviews_frame(
        spark,
        [(1, "a", "Good", "Works well", 5), (1, "b", "Fine", "It is fine", 2), (1, "b", "Hi", "buy now", 1), (1, "c", " ", "No title", 1), (1, "c", "Ok", "No stars", None)],
    )
    rows = {r.item_id: tuple(r)[1:] for r in summaries.item_summary(items, views, reviews).collect()}
    assert rows == {1: ("Lamp", "home", 3, 1, 5, 1, 2, 3.5), 2: ("Rope", "garden", 0, 0, 0, 0, 0, None)}


def test_copied_texts_ignore_case_spacing_and_retries(spark):
    reviews = reviews_frame(
        spark,
        [
            (1, "a", "x", "Great  item", 5),
            (2, "b", "x", " great item\t", 5),
            ("?", "b", "http://x", "GREAT ITEM", 5),
            (1, "c", "x", "posted twice by one", 5),
            (1, "c", "x", "posted twice by one", 5),
            (1, None, "x", "posted twice by one", 5),
            (1, "d", "x", "  ", 5),
            (1, "e", "x", None, 5),
            (1, "f", "x", "", 5),
        ],
    )
    rows = summaries.copied_texts(reviews.union(reviews)).collect()
    assert [tuple(r) for r in rows] == [("great item", 3, 2, 2, 1)]


def test_copied_review_texts_match_reference_sql(spark, odd):
    found = copied_review_texts(spark, odd)
    rows = found.collect()
    assert rows
    assert diff(found.columns, rows, *duckdb_rows(odd, COPIED_REVIEW_TEXTS_SQL)) == ""


def test_delivery_by_day_shows_days_without_deliveries(spark):
    def record(i, day, epoch, item="1"):
        return (i, dt.datetime(2026, 11, day, 12), item, str(epoch), "mobile", "a")

    noon = int(dt.datetime(2026, 11, 1, 12, tzinfo=dt.timezone.utc).timestamp())
    rows = [record(1, 1, noon), record(1, 1, noon), record(2, 1, noon - 90_000), record(3, 3, noon + 82_799), record(4, 3, "?", "x")]
    log = spark.createDataFrame(rows, schemas.VIEW_WIRE)
    got = [tuple(r) for r in summaries.delivery_by_day(log, parse.view_checks()).orderBy("arrival_date").collect()]
    assert got == [(dt.date(2026, 11, 1), 3, 1, 0, 0), (dt.date(2026, 11, 2), 0, 0, 0, 0), (dt.date(2026, 11, 3), 2, 0, 1, 1)]
    assert summaries.delivery_by_day(log.limit(0), parse.view_checks()).count() == 0
