"""A small hand-checked clickstream covering the detection rules, the filter and the reports."""

import pytest
from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.operators import catalog, detection, filtering, reports
from tests.helpers import reviews_frame, views_frame

T0 = 1606824000  # 2020-12-01 12:00:00 UTC


@pytest.fixture(scope="module")
def views(spark):
    # Made-up traffic: bots, a clean address at the threshold, an unknown item, a NULL address.
    rows = []
    rows += [("10.0.0.1", 1, "desktop", T0)] * 6  # just over the threshold
    rows += [("10.0.0.2", 2, "mobile", T0)] * 5  # exactly at the threshold
    rows += [("10.0.0.3", 3, "tablet", T0 + 60 * i) for i in range(6)]  # hourly rule only
    rows += [("10.0.0.4", 1, "desktop", T0)] * 6 + [("10.0.0.4", 1, "desktop", T0 + 100)]  # peak, low average
    rows += [("10.0.0.5", 99, "mobile", T0)]  # unknown item
    rows += [(None, 2, "mobile", T0)]  # NULL address
    return views_frame(spark, rows)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, "a", None, "1"), (2, "b", None, "1"), (3, "c", None, "2"), (4, "d", None, "3")]
    return catalog.valid_items(spark.createDataFrame(rows, schemas.ITEMS))


@pytest.fixture(scope="module")
def review_rows(spark):
    # Made-up reviews, including spam and incomplete ones.
    return reviews_frame(
        spark,
        [
            (1, "10.0.0.2", "good", "works well", 4),
            (1, "10.0.0.3", "fine", "does the job", 5),
            (1, "10.0.0.1", "great", "love it", 9),
            (2, "10.0.0.2", "deal", "click here http://example.com", 9),
            (2, "10.0.0.3", "", "no title", 1),
            (2, "10.0.0.5", "hm", "  ", 1),
            (2, "10.0.0.5", "bad", "broke", 0),
            (3, "10.0.0.2", "WOW", "BEST THING EVER", 9),
            (3, "10.0.0.3", "ok", "no stars", None),
        ],
    )


def ips(df):
    return sorted(r.ip for r in df.select("ip").collect())


def test_rules_flag_the_expected_addresses(views):
    assert ips(detection.suspicious_ips_average(views)) == ["10.0.0.1"]
    assert ips(detection.suspicious_ips(views)) == ["10.0.0.1", "10.0.0.4"]
    assert ips(detection.suspicious_ips_hourly(views)) == ["10.0.0.1", "10.0.0.3", "10.0.0.4"]


def test_per_second_peaks_and_offending_buckets(views):
    got = {r.ip: (r.peak_amount, r.n_buckets) for r in detection.suspicious_ips(views).collect()}
    assert got == {"10.0.0.1": (6, 1), "10.0.0.4": (6, 1)}


def test_filter_and_reports(spark, views, items, review_rows):
    blocked = detection.suspicious_ips(views).select("ip")
    kept = filtering.filter_blocked(views, blocked)
    assert kept.count() == 12
    assert filtering.filter_blocked(review_rows, blocked).count() == 8
    top = [(r.item_id, r.views) for r in reports.top_items(kept).collect()]
    assert top == [(3, 6), (2, 5), (99, 1)]
    cats = [(r.category, r.views) for r in reports.top_categories(kept, items).collect()]
    assert cats == [("2", 6), ("1", 5)]
    devices = {r.device_type: r.views for r in reports.device_distribution(kept).collect()}
    assert devices == {"mobile": 6, "tablet": 6}
    ratings = sorted(
        (r.item_id, r.n_reviews, r.avg_stars)
        for r in reports.average_ratings(filtering.filter_blocked(review_rows, blocked)).collect()
    )
    assert ratings == [(1, 2, 4.5), (2, 1, 0.0)]


def test_compare_rules_laws(views):
    rows = detection.compare_detection_rules(views).collect()
    for r in rows:
        assert (not r.average) or r.per_second
        assert (not r.per_second) or r.hourly
    assert {r.ip for r in rows} == {"10.0.0.1", "10.0.0.3", "10.0.0.4"}


def test_threshold_sweep_never_grows(views):
    rows = detection.threshold_sweep(views).collect()
    assert len(rows) == 60
    for rule in detection.RULES:
        series = [r.flagged_ips for r in sorted((r for r in rows if r.rule == rule), key=lambda r: r.threshold)]
        assert series == sorted(series, reverse=True)
    at5 = {r.rule: r.flagged_ips for r in rows if r.threshold == 5}
    assert at5 == {"per_second": 2, "hourly": 3, "average": 1}


def test_rank_bursts_positions(spark, views):
    bursts = detection.offending_buckets(views)
    from clickguard.operators.ordering import number_rows

    ranked = number_rows(bursts, [F.desc("amount"), F.asc("ip"), F.asc("bucket_start")]).orderBy("position").collect()
    assert [(r.position, r.ip) for r in ranked] == [(1, "10.0.0.1"), (2, "10.0.0.4")]


def test_reports_from_the_shared_count_table_equal_direct_reports(spark, views, items, review_rows):
    from clickguard.operators import reviews as review_ops

    cube = reports.views_by_item_and_device(views)
    items_direct = [tuple(r) for r in reports.top_items(views).collect()]
    assert [tuple(r) for r in reports.rank_items(reports.item_counts_from_cube(cube)).collect()] == items_direct
    cats = reports.rank_categories(reports.categories_from_item_counts(reports.item_counts_from_cube(cube), items))
    assert [tuple(r) for r in cats.collect()] == [tuple(r) for r in reports.top_categories(views, items).collect()]
    dev = sorted(map(tuple, reports.device_shares(reports.device_counts_from_cube(cube)).collect()), key=str)
    assert dev == sorted(map(tuple, reports.device_distribution(views).collect()), key=str)
    labelled = review_ops.label_spam(review_rows)
    a = sorted(map(tuple, reports.average_ratings_from_labelled(labelled).collect()))
    assert a == sorted(map(tuple, reports.average_ratings(review_rows).collect()))


def brute_force_sessions(rows, gap_s):
    """Sessions by a plain loop over each address's sorted view times."""
    by_ip = {}
    for ip, _, _, epoch in rows:
        if ip is not None and epoch is not None:
            by_ip.setdefault(ip, []).append(epoch)
    out = []
    for ip, times in by_ip.items():
        times.sort()
        no, start, last, n = 1, times[0], times[0], 0
        for t in times:
            if t - last >= gap_s:
                out.append((ip, no, start, last, last - start, n))
                no, start, n = no + 1, t, 0
            last, n = t, n + 1
        out.append((ip, no, start, last, last - start, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    import random

    rng = random.Random(11)
    rows = [("100.64.0.1", 1, "mobile", T0 + rng.randint(0, 20000)) for _ in range(400)]  # a hot carrier address
    rows += [("10.0.0.7", 1, "mobile", T0), ("10.0.0.7", 1, "mobile", T0 + 1800), ("10.0.0.7", 1, "mobile", T0 + 3599)]
    rows += [("10.0.0.8", 1, "mobile", T0 + 5)] * 3 + [(None, 1, "mobile", T0), ("10.0.0.9", 1, "mobile", None)]
    got = sorted(tuple(r) for r in detection.ip_sessions(views_frame(spark, rows)).collect())
    assert got == brute_force_sessions(rows, 1800)
    sevens = [r for r in got if r[0] == "10.0.0.7"]
    assert [r[1] for r in sevens] == [1, 2]
