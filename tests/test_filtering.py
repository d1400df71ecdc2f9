"""The blocklist filter follows NOT IN for NULL addresses, broadcast or shuffled."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickguard.operators import filtering
from clickguard.plans.filtering import filter_and_write
from clickguard import schemas
from clickguard.sinks.files import read_json
from tests.helpers import blocklist_frame, views_frame


@pytest.fixture
def abn(spark):
    return views_frame(spark, [("a", 1, "mobile", 1), ("b", 1, "mobile", 1), (None, 1, "mobile", 1)])


@pytest.mark.parametrize("broadcast_bytes", [filtering.BROADCAST_BYTES, 0])
@pytest.mark.parametrize(
    "blocked,kept_not_in,kept_anti",
    [(["a"], ["b"], ["b", None]), (["a", None], [], ["b", None]), ([], ["a", "b", None], ["a", "b", None])],
)
def test_null_semantics(spark, abn, blocked, kept_not_in, kept_anti, broadcast_bytes):
    bl = blocklist_frame(spark, blocked)
    key = lambda v: (v is None, v or "")
    got = [r.ip for r in filtering.filter_blocked(abn, bl, broadcast_bytes=broadcast_bytes).collect()]
    assert sorted(got, key=key) == sorted(kept_not_in, key=key)
    got = [r.ip for r in filtering.filter_blocked(abn, bl, nulls="keep", broadcast_bytes=broadcast_bytes).collect()]
    assert sorted(got, key=key) == sorted(kept_anti, key=key)


def test_not_in_matches_spark_sql(spark, abn):
    bl = blocklist_frame(spark, ["a"])
    abn.createOrReplaceTempView("t_events")
    bl.createOrReplaceTempView("t_blocklist")
    expected = spark.sql(filtering.NOT_IN_SQL.format(events="t_events", blocklist="t_blocklist")).collect()
    assert sorted(map(tuple, filtering.filter_blocked(abn, bl).collect())) == sorted(map(tuple, expected))


def test_appended_views_take_less_room_than_their_text(spark, scratch):
    views = views_frame(spark, [(f"10.0.{i % 7}.{i % 251}", i, "mobile", i) for i in range(5000)])
    for _ in range(2):
        filter_and_write(views, blocklist_frame(spark, ["10.0.0.0"]), f"{scratch}/out", mode="append")
    kept = read_json(spark, f"{scratch}/out", schemas.VIEW_WIRE)
    assert kept.count() == 2 * views.where("ip <> '10.0.0.0'").count()
    text = spark.read.text(f"{scratch}/out").agg(F.sum(F.length("value") + 1)).first()[0]
    assert 3 * sum(f.stat().st_size for f in Path(scratch, "out").glob("part-*")) < text


def test_overwrite_twice_holds_once(spark, abn, scratch):
    bl = blocklist_frame(spark, ["a"])
    out = f"{scratch}/filtered"
    first = filter_and_write(abn, bl, out)
    filter_and_write(abn, bl, out)
    assert read_json(spark, out, schemas.VIEW_WIRE).count() == 1
    assert (first.input_rows, first.blocklist_rows, first.kept_rows) == (3, 1, 1)


def test_append_twice_holds_twice(spark, abn, scratch):
    bl = blocklist_frame(spark, ["a"])
    out = f"{scratch}/filtered"
    filter_and_write(abn, bl, out, mode="append")
    filter_and_write(abn, bl, out, mode="append")
    assert read_json(spark, out, schemas.VIEW_WIRE).count() == 2


def test_json_round_trip_keeps_microseconds(spark, scratch):
    import datetime as dt

    ts = dt.datetime(2026, 11, 1, 1, 9, 47, 882581)
    df = spark.createDataFrame([(1, ts, "7", "1.0", "mobile", "a")], schemas.VIEW_WIRE)
    out = f"{scratch}/j"
    filter_and_write(df, blocklist_frame(spark, []), out)
    assert read_json(spark, out, schemas.VIEW_WIRE).first().arrival_ts == ts


def test_missing_blocklist_reads_as_empty(spark, scratch):
    from clickguard.plans.filtering import current_blocklist

    assert current_blocklist(spark, scratch).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [filtering.BROADCAST_BYTES, 0])
@pytest.mark.parametrize("blocked,kept", [(["a"], 1), (["a", None], 0), ([], 3)])
def test_filter_audit_counts(spark, abn, blocked, kept, broadcast_bytes):
    row = filtering.filter_audit(abn, blocklist_frame(spark, blocked), broadcast_bytes).first()
    assert (row.input_rows, row.blocklist_rows, row.kept_rows) == (3, len(blocked), kept)


def test_stale_entries_go_by_the_bytes_of_the_blocklist(spark, abn):
    blocklist = blocklist_frame(spark, ["a" * 50, "b"])
    reviews = abn.limit(0)
    plan = lambda limit: filtering.stale_blocklist_entries(blocklist, abn, reviews, limit)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan(1000) and "LeftSemi" not in plan(10)
    assert [r.ip for r in filtering.stale_blocklist_entries(blocklist, abn, reviews, 10).collect()] == ["a" * 50]
