"""Round trips of the file formats and the catalog rules."""

from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.operators import catalog
from clickguard.operators.ordering import number_rows
from clickguard.plans.logs import read_review_tsv
from clickguard.sinks.blocklist import read_blocklist, upsert_blocklist
from clickguard.sinks.files import load_or_create, read_items_csv, write_items_csv, write_tsv_log
from clickguard.sources.items import split_concatenated_json
from clickguard.sources.logs import read_tsv_lines, split_log_lines, tsv_to_json


def test_blocklist_upsert_is_idempotent_and_never_stores_null(spark, scratch):
    store = f"{scratch}/blocklist"
    assert read_blocklist(spark, store).count() == 0
    ips = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "ip string")
    assert upsert_blocklist(spark, ips, store).count() == 2
    assert upsert_blocklist(spark, ips, store).count() == 0
    stored = sorted(r.ip for r in read_blocklist(spark, store).collect())
    assert stored == ["a", "b"]


def test_review_tsv_round_trip_keeps_quotes_and_spaces(spark, scratch):
    # Made-up reviews with awkward quotes, tabs and line breaks.
    rows = [
        (1, None, "7", "1.5", "mobile", " 10.0.0.1", '"quoted', 'say "hi"\tthere\r\nnow ', None),
        (2, None, None, "", "tablet", "b", "", "  ", "3"),
    ]
    df = spark.createDataFrame(rows, schemas.REVIEW_WIRE)
    path = f"{scratch}/tsv"
    write_tsv_log(df, path, "reviews")
    back = sorted(tuple(r) for r in read_review_tsv(spark, path).collect())
    assert back == sorted(
        [
            ("7", "1.5", "mobile", " 10.0.0.1", '"quoted', 'say "hi" there  now ', ""),
            ("", "", "tablet", "b", "", "  ", "3"),
        ]
    )
    first_lines = spark.read.text(path).where(F.col("value").startswith("item_id")).count()
    assert first_lines == spark.read.text(path).select(F.input_file_name()).distinct().count()


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def test_tsv_lines_width_quotes_and_carriage_returns(spark):
    # Made-up log lines, some deliberately malformed.
    lines = _lines(
        spark,
        [
            ("h/views/1_view.tsv", 1, "item_id\ttimestamp\tdevice_type\tip"),
            ("h/views/1_view.tsv", 2, '"7\t1.0\tmobile\t10.0.0.1\r'),
            ("h/views/1_view.tsv", 3, "8\t\ttablet"),
            ("h/views/1_view.tsv", 4, "9\t2.0\tdesktop\tb\textra"),
            ("h/views/1_view.tsv", 5, ""),
            ("h/views/1_view.tsv", 6, "\r"),
            ("h/reviews/1_reviews.tsv", 2, "1\t2\t3\t4\t5\t6\t7"),
        ],
    )
    got = {r.line_no: r for r in read_tsv_lines(lines, "views").collect()}
    assert sorted(got) == [2, 3, 4]
    assert (got[2].item_id, got[2].ip, got[2].corrupt_record) == ('"7', "10.0.0.1", None)
    assert got[3].item_id is None and got[3].corrupt_record == "8\t\ttablet"
    assert got[4].corrupt_record == "9\t2.0\tdesktop\tb\textra"
    records, bad = split_log_lines(lines, "views")
    assert records.count() + bad.count() == 3


def test_tsv_to_json_leaves_out_empty_fields(spark):
    # A made-up review log line.
    import json

    lines = _lines(spark, [("h/reviews/1_reviews.tsv", 2, '1\t2.5\t\tip\t"t"\ttext é\t')])
    row = tsv_to_json(lines, "reviews").first()
    assert json.loads(row.json) == {"item_id": "1", "date_timestamp": "2.5", "ip": "ip", "review_title": '"t"', "review_text": "text é"}


def test_item_csv_round_trip(spark, scratch):
    rows = [(1, "a, b", 'say "x"\nnext', "1"), (2, "b", None, "2"), (3, "c", "", "3"), (4, " lead", "{x}", "4")]
    df = spark.createDataFrame(rows, schemas.ITEMS)
    path = f"{scratch}/items"
    write_items_csv(df, path)
    assert sorted(map(tuple, read_items_csv(spark, path).collect())) == sorted(rows)


def test_split_concatenated_json(spark):
    # A made-up export with braces and quotes inside strings.
    body = '{"item_id": 1, "title": "a"}{"item_id": 2, "title": "b}{c", "description": "q\\"{"}{"item_id": 3, "description": null}'
    bodies = spark.createDataFrame([("f", body)], schemas.ITEM_DUMP)
    got = sorted((r.item_id, r.title, r.description) for r in split_concatenated_json(bodies).collect())
    assert got == [(1, "a", None), (2, "b}{c", 'q"{'), (3, None, None)]


def test_catalog_rules_and_renumbering(spark):
    # Made-up catalog rows, several deliberately broken.
    rows = [
        (1000, "ok title" + " " * 42, "d", "1  "),
        (1001, "x" * 51, "d", "1"),
        (1002, "t", None, None),
        (1003, "dup", "d", "2"),
        (1003, "dup", "d", "2"),
        (1004, "   ", "d", "3"),
        (1005, "t2", None, "5"),
        (1006, "é" * 50, None, "6"),
    ]
    df = spark.createDataFrame(rows, schemas.ITEMS)
    valid, rejected = catalog.prepare_items(df)
    assert sorted((r.item_id, r.title, r.category) for r in valid.collect()) == [
        (1000, "ok title", "1"), (1005, "t2", "5"), (1006, "é" * 50, "6")]
    reasons = sorted((r.item_id, tuple(r.reasons)) for r in rejected.collect())
    assert reasons == [
        (1001, ("title",)), (1002, ("category",)), (1003, ("repeated_id",)), (1003, ("repeated_id",)), (1004, ("title",))]
    renumbered = sorted((r.new_id, r.old_id) for r in catalog.renumber_items(valid).collect())
    assert renumbered == [(1, 1000), (2, 1005), (3, 1006)]


def test_number_rows_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    data = [(rng.randint(0, 50), f"ip{rng.randint(0, 30)}", i) for i in range(500)]
    df = spark.createDataFrame(data, "amount long, ip string, b long").repartition(7)
    got = number_rows(df, [F.desc("amount"), F.asc("ip"), F.asc("b")]).collect()
    expected = sorted(data, key=lambda r: (-r[0], r[1], r[2]))
    assert [(r.amount, r.ip, r.b) for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, 501))


def test_sample_does_not_depend_on_partitioning(spark):
    items = spark.range(1, 301).select(F.col("id").alias("item_id"))
    a = [tuple(r) for r in catalog.sample_item_ids(items.repartition(1), 20, 7).collect()]
    b = [tuple(r) for r in catalog.sample_item_ids(items.repartition(9), 20, 7).collect()]
    assert a == b and len({i for _, i in a}) == 20 and [p for p, _ in a] == list(range(1, 21))
    assert catalog.sample_item_ids(items.limit(5), 20, 7).count() == 5


def test_load_or_create_reuses_the_stored_table(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    path = f"{scratch}/t"
    assert load_or_create(spark, path, build).count() == 3
    assert load_or_create(spark, path, build).count() == 3
    assert len(calls) == 1
    load_or_create(spark, path, build, force=True)
    assert len(calls) == 2


def test_registered_landed_views_see_files_landed_later(spark, scratch):
    import datetime as dt

    from clickguard.plans.logs import read_arrival_window, register_landed_views
    from clickguard.sinks.landing import land_by_arrival_hour

    def batch(day, ids):
        ts = dt.datetime(2026, 11, day, 5, 0, 0, 123456)
        return spark.createDataFrame([(i, ts, f" {i} ", f"{1793494600 + i}.5", "mobile", "a") for i in ids], schemas.VIEW_WIRE)

    root = f"{scratch}/landed"
    land_by_arrival_hour(batch(2, [1, 2]), root)
    register_landed_views(spark, root, "landed_views_test")
    assert spark.table("landed_views_test").count() == 2
    assert spark.newSession().table("landed_views_test").count() == 2
    land_by_arrival_hour(batch(3, [3]), root)
    land_by_arrival_hour(batch(30, [4]).union(batch(1, [5]).withColumn("arrival_ts", F.lit(dt.datetime(2026, 12, 1)))), root)
    rows = spark.table("landed_views_test").orderBy("record_id").collect()
    assert [(r.record_id, r.item_id, r.epoch_s) for r in rows] == [(i, i, 1793494600 + i) for i in range(1, 6)]
    window = read_arrival_window(spark, root)
    assert sorted(r.record_id for r in window.collect()) == [1, 2, 3, 4]


def test_tsv_files_batch_and_stream(spark, scratch):
    import os

    from clickguard.sources.logs import read_tsv_files, stream_tsv_files

    folder = f"{scratch}/views"
    os.makedirs(folder)
    # Made-up log files in the generator's format.
    with open(f"{folder}/1_view.tsv", "w") as f:
        f.write('item_id\ttimestamp\tdevice_type\tip\n"7\t1.0\tmobile\t10.0.0.1\n8\t2.0\ttablet\n')
    got = read_tsv_files(spark, folder, "views").collect()
    assert [(r.item_id, r.ip) for r in got if r._corrupt_record is None] == [('"7', "10.0.0.1")]
    assert [r._corrupt_record for r in got if r._corrupt_record is not None] == ["8\t2.0\ttablet"]
    q = (
        stream_tsv_files(spark, folder, "views")
        .writeStream.format("memory")
        .queryName("tsv_stream_test")
        .option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert spark.table("tsv_stream_test").count() == 2


def test_blocklist_compaction_keeps_each_address_once(spark, scratch):
    import datetime as dt

    from clickguard.sinks.blocklist import compact_blocklist

    store = f"{scratch}/store"
    first, later = dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 5)
    for stamp, ips in [(first, ["a", "b"]), (later, ["c"])]:
        upsert_blocklist(spark, spark.createDataFrame([(ip,) for ip in ips], "ip string"), store, listed_at=stamp)
    compacted = compact_blocklist(spark, store, f"{scratch}/compacted")
    assert sorted((r.ip, r.listed_at) for r in compacted.collect()) == [("a", first), ("b", first), ("c", later)]
    assert read_blocklist(spark, store).count() == 3


def test_concatenated_json_files_are_read_object_by_object(spark, scratch):
    from clickguard.sources.items import read_concatenated_json

    bodies = ['{"item_id": 1, "title": "a } b"}{"item_id": 2, "title": null}']
    spark.createDataFrame([(b,) for b in bodies], "value string").coalesce(1).write.text(f"{scratch}/dump")
    rows = read_concatenated_json(spark, f"{scratch}/dump").collect()
    assert sorted((r.item_id, r.title) for r in rows) == [(1, "a } b"), (2, None)]
