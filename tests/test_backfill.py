"""The replay of landed days against a plain day-by-day loop. All records are made up."""

import datetime as dt
import random
from collections import Counter

import pytest

from clickguard import schemas
from clickguard.operators import replay
from clickguard.plans.backfill import backfill

UTC = dt.timezone.utc
FIRST = dt.datetime(2026, 11, 1, tzinfo=UTC)


def logs(seed=3, days=6):
    """Views in bursts of 5 and 6, some split over two arrival days, and reviews; a third of all views come from one address."""
    r = random.Random(seed)
    views, reviews = [], []

    def add(ip, day, epoch, to=views, hour=None):
        arrival = FIRST + dt.timedelta(days=day, hours=r.randrange(24) if hour is None else hour)
        to.append((len(to), arrival, "1", None if epoch is None else f"{epoch}.5", "mobile", ip))

    for day in range(days):
        for _ in range(60):
            ip = r.choice(["nat", "nat", None, "", *(f"10.0.0.{i}" for i in range(8))])
            add(ip, day, r.choice([None, r.randrange(10**6)]))
            add(ip if r.random() < 0.5 else "reader", day, r.randrange(10**6), reviews)
        for i in range(4):
            for n in range(r.choice([5, 6])):
                add(f"10.0.0.{r.randrange(8) if n == 0 else i + day}", day, 77)
    for day in (1, 2):
        for _ in range(5):
            add("split", day, 500)  # ten views in one second, five a day
    for _ in range(9):
        add(None, 0, 5)
    add("late", days + 2, 1, reviews, 0)  # a day without views, after one without anything
    return views, reviews


def plain_runs(views, reviews):
    blocked, rows, kept = set(), [], {"views": Counter(), "reviews": Counter()}
    for day in sorted({r[1].date() for r in views + reviews}):
        todays = [[r for r in log if r[1].date() == day] for log in (views, reviews)]
        seconds = Counter((r[5], r[3]) for r in todays[0] if r[5] is not None and r[3] is not None)
        new = {ip for (ip, _), n in seconds.items() if n > 5} - blocked
        blocked |= new
        left = [[r for r in log if not blocked or (r[5] is not None and r[5] not in blocked)] for log in todays]
        for name, log in zip(kept, left):
            kept[name].update((day, r[0]) for r in log)
        rows.append((day, len(todays[0]), len(todays[1]), len(new), len(blocked), len(left[0]), len(left[1])))
    return rows, kept, blocked


def frames(spark, views, reviews):
    return spark.createDataFrame(views, schemas.VIEW_WIRE), spark.createDataFrame([(*r, "Fine", "It is fine", "4") for r in reviews], schemas.REVIEW_WIRE)


def written(spark, out):
    return {name: Counter((r.arrival_date, r.record_id) for r in spark.read.parquet(f"{out}/{name}").collect()) for name in ("views", "reviews")}


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_days_equal_a_plain_loop_and_runs_repeat(spark, scratch, session_zone):
    views, reviews = logs()
    rows, kept, blocked = plain_runs(views, reviews)
    assert 0 < rows[0][4] < rows[-1][4] and "split" not in blocked
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        tables = frames(spark, views, reviews)
        for since in (None, None, dt.date(2026, 11, 3)):
            found = [tuple(r) for r in backfill(spark, *tables, scratch, since).collect()]
            assert found == [r for r in rows if since is None or r[0] >= since]
            assert written(spark, scratch) == kept
            assert sorted(r.ip for r in spark.read.parquet(f"{scratch}/blocklist").collect()) == sorted(blocked)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_day_that_loses_its_rows_is_emptied(spark, scratch):
    views, reviews = logs()
    backfill(spark, *frames(spark, views, reviews), scratch)
    burst = [(9000 + i, FIRST, "1", "9.0", "tv", ip) for ip in {r[5] for r in views if r[5] is not None} for i in range(6)]
    rows, kept, blocked = plain_runs(views + burst, reviews)
    assert rows[0][5] == 0
    assert [tuple(r) for r in backfill(spark, *frames(spark, views + burst, reviews), scratch).collect()] == rows
    assert written(spark, scratch) == kept
    assert {r.ip for r in spark.read.parquet(f"{scratch}/blocklist").collect()} == blocked


def test_a_long_blocklist_is_joined_instead_of_sent(spark):
    views, reviews = logs()
    df = frames(spark, views, reviews)[0]
    blocked = replay.first_blocked_days(df)
    found = [sorted((r.record_id, r.kept) for r in replay.mark_kept(df, blocked, limit).collect()) for limit in (0, 1 << 30)]
    assert found[0] == found[1]


def test_nothing_landed(spark, scratch):
    assert backfill(spark, *frames(spark, [], []), scratch).count() == 0
