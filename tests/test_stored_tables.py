"""The item table's refresh, its versions, landing folders and exports, worked out by hand over made-up records."""

import datetime as dt
import json
import re

import pytest

from clickguard import schemas
from clickguard.operators import catalog
from clickguard.plans.catalog import refresh_items
from clickguard.plans.logs import register_landed_views
from clickguard.sinks.files import write_hourly
from clickguard.sinks.jdbc import export_items_json
from clickguard.sinks.landing import land_by_arrival_hour
from clickguard.sinks.versions import completed_versions, read_version, write_version
from clickguard.sources.events import read_arrival_range


def actions(df):
    return {r.item_id: (r.title, r.description, r.category, r.action) for r in df.collect()}


def test_refresh_merges_and_a_second_one_changes_nothing(spark, scratch):
    old = [(1, "Lamp  ", None, "1 "), (2, "Rope", "", "2"), (3, "Gone", "x", "3"), (4, "Cup", "x", "4"), (5, "Bad soon", None, "5")]
    new = [(1, "Lamp", None, "1"), (2, "Rope", None, "2 "), (4, "Mug ", "x", "4"), (5, "", None, "5"), (6, "New", None, "6"), (7, "Twice", None, "6"), (7, "Twice", None, "6")]
    write_version(spark.createDataFrame(old, schemas.ITEMS), scratch)
    rows = spark.createDataFrame(new, schemas.ITEMS)
    expected = {
        1: ("Lamp", None, "1", "unchanged"), 2: ("Rope", None, "2", "updated"), 3: ("Gone", "x", "3", "kept"),
        4: ("Mug", "x", "4", "updated"), 5: ("Bad soon", None, "5", "kept"), 6: ("New", None, "6", "inserted"),
    }
    assert actions(refresh_items(spark, rows, scratch)) == expected
    again = actions(refresh_items(spark, rows, scratch))
    assert {i: a[:3] for i, a in again.items()} == {i: a[:3] for i, a in expected.items()}
    assert {a[3] for a in again.values()} == {"unchanged", "kept"}
    assert completed_versions(spark, scratch) == [1, 2, 3]


def test_first_refresh_inserts_every_item(spark, scratch):
    rows = spark.createDataFrame([(1, "Lamp", None, "1")], schemas.ITEMS)
    assert actions(refresh_items(spark, rows, f"{scratch}/none")) == {1: ("Lamp", None, "1", "inserted")}
    assert catalog.merge_items(rows.limit(0), rows.limit(0)).isEmpty()


def test_a_failed_write_leaves_the_version_before(spark, scratch):
    write_version(spark.range(3), scratch)
    with pytest.raises(Exception, match="made to fail"):
        write_version(spark.range(5).selectExpr("if(id = 4, raise_error('made to fail'), id) AS id"), scratch)
    assert read_version(spark, scratch).count() == 3
    assert write_version(read_version(spark, scratch).union(spark.range(1)), scratch).count() == 4


def landed(spark, root):
    """One view an hour in its own arrival folder, and one in a folder that its arrival time doesn't belong to."""
    hours = [dt.datetime(2026, 11, 1, h, 30, tzinfo=dt.timezone.utc) for h in range(4)]
    rows = [(h, at, "1", "10.0", "tv", "a") for h, at in enumerate(hours)]
    land_by_arrival_hour(spark.createDataFrame(rows, schemas.VIEW_WIRE), root)
    stray = spark.createDataFrame([(99, hours[1], "1", "10.0", "tv", "a")], schemas.VIEW_WIRE)
    stray.write.mode("append").option("timestampFormat", schemas.JSON_TIMESTAMP_FORMAT).json(f"{root}/year=2026/month=11/day=1/hour=3")
    return hours


def test_an_arrival_window_reads_only_its_folders(spark, scratch):
    hours = landed(spark, scratch)
    found = read_arrival_range(spark, scratch, "views", hours[0] + dt.timedelta(minutes=1), hours[2] + dt.timedelta(minutes=1))
    assert sorted(r.record_id for r in found.collect()) == [1, 2]


def test_registered_views_can_be_asked_for_one_arrival_hour(spark, scratch):
    landed(spark, scratch)
    assert register_landed_views(spark, scratch, "hourly_test").count() == 5
    hour = spark.table("hourly_test_by_hour").where("year = 2026 and month = 11 and day = 1 and hour = 3")
    assert sorted(r.record_id for r in hour.collect()) == [3, 99]
    filters = re.search("PartitionFilters: .*", hour._jdf.queryExecution().toString())[0]
    assert all(part in filters for part in schemas.HOUR_PARTS)


def test_exported_items_are_json_lines(spark, scratch):
    items = [(1, 'Lamp "big"', None, "1"), (2, "{Rope}", "a\nb", "2"), (2, "{Rope}", "a\nb", "2")]
    export_items_json(spark.createDataFrame(items, schemas.ITEMS), f"{scratch}/json")
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/json").collect()]
    assert sorted((x["item_id"], x["title"], x.get("description"), x["category"]) for x in lines) == items


def test_hourly_folders_follow_the_event_in_utc(spark, scratch):
    last = int(dt.datetime(2026, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())
    write_hourly(spark.createDataFrame([(1, last), (2, last + 1), (2, last + 1), (3, -1), (4, None)], "record_id bigint, epoch_s bigint"), f"{scratch}/hours")
    found = spark.read.parquet(f"{scratch}/hours").select("record_id", "year", "month", "day", "hour").collect()
    assert sorted(map(tuple, found)) == [(1, 2026, 12, 31, 23), (2, 2027, 1, 1, 0), (2, 2027, 1, 1, 0), (3, 1969, 12, 31, 23), (4, None, None, None, None)]
