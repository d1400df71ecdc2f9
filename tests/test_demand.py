"""Next items, surges, networks, samples and the view cube against plain versions. All records are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from clickguard import schemas
from clickguard.operators import journeys, networks, samples, surges
from clickguard.plans.demand import update_view_cube

PARSED = "record_id bigint, item_id bigint, epoch_s bigint, device_type string, ip string"
HOUR = 3600


def parsed(spark, rows):
    """Parsed views from (item_id, epoch_s, ip); record ids fall, so that ties are not in the order of the rows."""
    return spark.createDataFrame([(len(rows) - i, item, epoch, "tv", ip) for i, (item, epoch, ip) in enumerate(rows)], PARSED).repartition(3)


def test_next_items_equal_a_plain_loop(spark):
    r = random.Random(2)
    rows = [(r.randrange(6), r.randrange(40_000), r.choice(["nat", "nat", *map(str, range(5))])) for _ in range(3000)]
    rows += [(1, 100_000, "x"), (2, 101_799, "x"), (3, 103_599, "x"), (4, 110_000, "x"), (5, 110_000, "x")]
    histories, steps = defaultdict(list), Counter()
    for i, (item, epoch, ip) in enumerate(rows):
        histories[ip].append((epoch, len(rows) - i, item))
    for history in histories.values():
        history.sort()
        steps.update((a[2], b[2]) for a, b in zip(history, history[1:]) if a[2] != b[2] and b[0] - a[0] < 1800)
    found = journeys.item_steps(parsed(spark, rows))
    assert {(a, b): n for a, b, n in found.collect()} == steps
    expected = []
    for item in {a for a, _ in steps}:
        ordered = sorted((-n, b) for (a, b), n in steps.items() if a == item)[:3]
        expected += [(item, rank, b, -n) for rank, (n, b) in enumerate(ordered, 1)]
    assert sorted(map(tuple, journeys.next_items(found).collect())) == sorted(expected)


def test_surges_are_found_and_steady_items_left_alone(spark):
    start, counts = 1_793_491_200, {}
    for h in range(200):
        counts[1, h] = 12  # steady, except for
        counts[2, h] = h % 2 * 4  # every other hour
        counts[3, h] = 11 if h >= 150 else 0  # new
        counts[4, h] = int(h == 0)  # unseen since
    counts |= {(1, 180): 37, (1, 190): 36, (2, 170): 10, (2, 167): 99, (2, 199): 9, (4, 168): 10, (4, 170): 9}
    rows = [(item, start + HOUR * h + i % HOUR, "a") for (item, h), n in counts.items() for i in range(n)] + [(None, start, "a"), (1, None, "a")]
    expected = []
    for (item, h), n in counts.items():
        usual = median(counts.get((item, h - back), 0) for back in range(1, 169))
        first = min(hour for (i, hour), k in counts.items() if i == item and k)
        if n >= 10 and n > 3 * usual and h - first >= 168:
            expected.append((item, start + HOUR * h, n, usual))
    assert [(i, (s - start) // HOUR) for i, s, _, _ in sorted(expected)] == [(1, 180), (2, 170), (4, 168)]
    assert sorted(map(tuple, surges.item_surges(parsed(spark, rows)).collect())) == sorted(expected)


def test_networks_equal_trying_every_range(spark):
    r = random.Random(4)
    active = {f"10.{r.choice([0, 0, 1])}.{r.randrange(4)}.{r.randrange(64)}": r.random() < 0.5 for _ in range(120)}
    active |= {f"200.7.7.{i}": i < 3 for i in range(8, 12)} | {f"9.9.9.{i}": True for i in range(3)} | {f"255.255.255.{i}": True for i in range(250, 256)}
    active |= {f"8.8.{i}.1": i < 2 for i in range(4)}
    odd = [None, "", " 9.9.9.9", "9.9.9.9\n", "9.9.9.09", "9.9.9.256", "9.9.9", "9.9.9.9.9", "unknown"]
    views = [(i, None, "1", "1.0", "tv", ip) for i, ip in enumerate([*active, *list(active)[::3], *odd])]
    blocked = [(ip, None) for ip, listed in active.items() if listed] + [(ip, None) for ip in odd] + [("9.9.9.1", None), ("7.7.7.7", None)]
    count = Counter(v[5] for v in views)
    number = {ip: int.from_bytes(bytes(map(int, ip.split(".")))) for ip in active}
    taken, expected = set(), set()
    for bits in range(16, 29):
        groups = defaultdict(list)
        for ip in active:
            groups[number[ip] >> 32 - bits].append(ip)
        for net, ips in groups.items():
            listed = [ip for ip in ips if active[ip]]
            if len(ips) >= 4 and 2 * len(listed) > len(ips) and not taken & set(ips):
                taken |= set(ips)
                name = ".".join(map(str, (net << 32 - bits).to_bytes(4)))
                expected.add((f"{name}/{bits}", len(ips), len(listed), sum(count[ip] for ip in ips if not active[ip])))
    found = networks.blocked_networks(spark.createDataFrame(views, schemas.VIEW_WIRE), spark.createDataFrame(blocked, schemas.BLOCKLIST))
    assert {tuple(row) for row in found.collect()} == expected and len(expected) >= 3


def test_samples_have_their_size_and_estimate_totals(spark):
    r = random.Random(5)
    rows = []
    for hour in range(300):
        for i in range(r.choice([3, 20, 21, 120])):
            heavy = r.random() < 0.5
            rows.append((r.randrange(9), HOUR * hour + r.randrange(HOUR), "nat" if heavy else f"10.0.0.{r.randrange(60)}"))
    views = parsed(spark, rows + [(1, None, "a"), (1, 5, None)])
    found = samples.sample_views(views).collect()
    assert sorted(map(tuple, samples.sample_views(views.repartition(7)).collect())) == sorted(map(tuple, found))
    assert sorted(map(tuple, samples.sample_views(views, seed=8).collect())) != sorted(map(tuple, found))
    sizes, pairs = Counter(epoch // HOUR for _, epoch, _ in rows), Counter((epoch // HOUR, ip) for _, epoch, ip in rows)
    drawn = defaultdict(list)
    for row in found:
        drawn[row.bucket_start // HOUR].append(row)
        assert row.ip_views == pairs[row.bucket_start // HOUR, row.ip] and row.stands_for >= 1
    for hour, size in sizes.items():
        assert sorted(row.position for row in drawn[hour]) == list(range(1, min(20, size) + 1))
        assert size > 20 or all(row.stands_for == 1 for row in drawn[hour])
    assert sum(row.stands_for / row.ip_views for row in found) == pytest.approx(len(pairs), rel=0.05)
    assert sum(row.stands_for for row in found) == pytest.approx(len(rows), rel=0.15)


def cube_rows(seed=6):
    r, first = random.Random(seed), dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        arrival = first + dt.timedelta(hours=r.randrange(72))
        event = arrival.timestamp() - r.choice([60, 60, 100_000])
        rows.append((i, arrival, r.choice(["1", "2", "3", "x", None]), r.choice([f"{event}", f"{event}", "NaN"]), r.choice(["tv", "tv ", None]), f"ip{r.randrange(500)}"))
    return rows


def test_cube_built_day_by_day_equals_one_run(spark, scratch):
    rows = cube_rows()
    items = spark.createDataFrame([(1, "Lamp", None, "home "), (2, "Rope", None, "garden")], schemas.ITEMS)
    blocklist = spark.createDataFrame([("ip1", None)], schemas.BLOCKLIST)
    load = lambda rows: spark.createDataFrame(rows, schemas.VIEW_WIRE)
    views, viewers = Counter(), defaultdict(set)
    for _, _, item, event, device, ip in rows:
        if item in ("1", "2") and event != "NaN" and ip != "ip1":
            values = {"event_date": dt.datetime.fromtimestamp(float(event), dt.timezone.utc).date(), "category": {"1": "home", "2": "garden"}[item], "device_type": device}
            for subset in range(8):
                names = [n for i, n in enumerate(values) if subset >> i & 1]
                key = (",".join(names), *(values[n] if n in names else None for n in values))
                views[key] += 1
                viewers[key].add(ip)

    def check(report):
        found = {tuple(r)[:4]: tuple(r)[4:] for r in report.collect()}
        assert {k: v[0] for k, v in found.items()} == views
        assert all(abs(found[k][1] - len(ips)) <= 0.05 * len(ips) for k, ips in viewers.items())

    check(update_view_cube(load(rows), blocklist, items, f"{scratch}/once"))
    days = sorted({r[1].date() for r in rows})
    for day in [*days, days[0], days[1]]:
        report = update_view_cube(load([r for r in rows if r[1].date() == day]), blocklist, items, f"{scratch}/daily")
    check(report)
    emptied = [(*r[:2], "x", *r[3:]) for r in rows if r[1].date() == days[0]]
    report = update_view_cube(load(emptied), blocklist, items, f"{scratch}/daily")
    views = Counter({k: n for k, n in views.items() if k[0] == ""})
    assert report.where("dimensions = ''").first().views < views["", None, None, None]
