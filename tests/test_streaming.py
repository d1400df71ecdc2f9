"""Streaming jobs: equal to batch, exactly once across restarts, and lateness."""

import datetime as dt

from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.operators import filtering, reports, reviews
from clickguard.sinks.blocklist import read_blocklist, seed_blocklist
from clickguard.sinks.files import read_json
from clickguard.sources.tables import stream_parquet
from clickguard.streaming import jobs
from clickguard.streaming.landing import land_log_stream
from clickguard.streaming.sinks import read_batches, read_latest, run_to_end
from tests.helpers import blocklist_frame, views_frame


def feed(df, folder, n):
    """Add ``df`` to a landing folder as new files."""
    df.repartition(n).write.mode("append").parquet(folder)


def rows_of(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: [(v is None, v if v is not None else 0) for v in t])


def test_filter_stream_equals_batch_across_restart(spark, scratch):
    views = views_frame(spark, [(f"10.0.0.{i % 7}", i % 5, "mobile", 1000 + i) for i in range(60)] + [(None, 1, "mobile", 5)])
    bl = blocklist_frame(spark, ["10.0.0.1", "10.0.0.2"])
    store = f"{scratch}/bl"
    seed_blocklist(bl, store)
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    first, second = views.where(F.col("record_id") < 30), views.where(F.col("record_id") >= 30)
    feed(first, src, 2)
    run_to_end(jobs.stream_filter_events(stream_parquet(spark, src, schemas.VIEW_WIRE), lambda: read_blocklist(spark, store), out, ck))
    feed(second, src, 3)
    run_to_end(jobs.stream_filter_events(stream_parquet(spark, src, schemas.VIEW_WIRE), lambda: read_blocklist(spark, store), out, ck))
    got = read_batches(spark, out, schemas.VIEW_WIRE, "json", {"timestampFormat": schemas.JSON_TIMESTAMP_FORMAT})
    expected = filtering.filter_blocked(views, bl)
    assert rows_of(got, ["record_id", "ip"]) == rows_of(expected, ["record_id", "ip"])


def test_burst_split_over_two_batches_is_flagged_after_the_second(spark, scratch):
    store, flagged, src, ck = f"{scratch}/bl", f"{scratch}/flagged", f"{scratch}/src", f"{scratch}/ck"

    def run():
        run_to_end(jobs.stream_suspicious_ips(stream_parquet(spark, src, schemas.VIEW_WIRE), store, flagged, ck))

    feed(views_frame(spark, [("10.0.0.9", 1, "mobile", 5000)] * 3), src, 1)
    run()
    assert read_blocklist(spark, store).count() == 0
    feed(views_frame(spark, [("10.0.0.9", 1, "mobile", 5000)] * 3), src, 1)
    run()
    assert [r.ip for r in read_blocklist(spark, store).collect()] == ["10.0.0.9"]


def test_lateness_allowance(spark, scratch):
    store, flagged, src, ck = f"{scratch}/bl", f"{scratch}/flagged", f"{scratch}/src", f"{scratch}/ck"
    newest = 2_000_000_000

    def run():
        run_to_end(jobs.stream_suspicious_ips(stream_parquet(spark, src, schemas.VIEW_WIRE), store, flagged, ck))

    feed(views_frame(spark, [("10.0.0.1", 1, "mobile", newest)]), src, 1)
    run()
    feed(views_frame(spark, [("10.0.0.2", 1, "mobile", newest - 23 * 3600)] * 6), src, 1)
    run()
    feed(views_frame(spark, [("10.0.0.3", 1, "mobile", newest - 26 * 3600)] * 6), src, 1)
    run()
    feed(views_frame(spark, [("10.0.0.4", 1, "mobile", newest - 25 * 3600)] * 6), src, 1)
    run()
    assert sorted(r.ip for r in read_blocklist(spark, store).collect()) == ["10.0.0.2", "10.0.0.4"]


def test_running_counts_and_ratings_equal_batch(spark, scratch, sf0001):
    from clickguard.sources.tables import read_table

    views = read_table(spark, sf0001, "view_log")
    revs = read_table(spark, sf0001, "review_log")
    bl = read_table(spark, sf0001, "ip_blocklist")
    vsrc, rsrc = f"{scratch}/v", f"{scratch}/r"
    for part in (0, 1):
        feed(views.where(F.pmod(F.col("record_id"), 2) == part), vsrc, 2)
        feed(revs.where(F.pmod(F.col("record_id"), 2) == part), rsrc, 2)
        run_to_end(jobs.stream_device_counts(stream_parquet(spark, vsrc, schemas.VIEW_WIRE), f"{scratch}/dc", f"{scratch}/ck1"))
        run_to_end(
            jobs.stream_average_ratings(stream_parquet(spark, rsrc, schemas.REVIEW_WIRE), bl, f"{scratch}/ar", f"{scratch}/ck2")
        )
        run_to_end(jobs.stream_spam_labels(stream_parquet(spark, rsrc, schemas.REVIEW_WIRE), f"{scratch}/sl", f"{scratch}/ck3"))
        run_to_end(jobs.stream_dedupe(stream_parquet(spark, vsrc, schemas.VIEW_WIRE), f"{scratch}/dd", f"{scratch}/ck4"))
    devices = read_latest(spark, f"{scratch}/dc", ["device_type"])
    expected = reports.device_distribution(views)
    assert rows_of(devices, ["device_type", "views"]) == rows_of(expected, ["device_type", "views"])
    ratings = jobs.read_average_ratings(read_latest(spark, f"{scratch}/ar", ["item_id"]))
    expected = reports.average_ratings(filtering.filter_blocked(revs, bl))
    assert rows_of(ratings, ["item_id", "n_reviews", "avg_stars"]) == rows_of(expected, ["item_id", "n_reviews", "avg_stars"])
    labelled = spark.read.parquet(f"{scratch}/sl")
    assert rows_of(labelled, ["record_id", "is_spam"]) == rows_of(reviews.label_spam(revs), ["record_id", "is_spam"])
    deduped = spark.read.parquet(f"{scratch}/dd")
    assert deduped.count() == views.select("record_id").distinct().count() == deduped.select("record_id").distinct().count()


def test_landing_lands_each_line_once_across_restart(spark, scratch):
    # Made-up log lines, one deliberately malformed.
    lines = [
        ("h/views/1_view.tsv", 1, "item_id\ttimestamp\tdevice_type\tip"),
        ("h/views/1_view.tsv", 2, "7\t1.0\tmobile\ta"),
        ("h/views/1_view.tsv", 3, "bad line"),
        ("h/views/2_view.tsv", 1, "item_id\ttimestamp\tdevice_type\tip"),
        ("h/views/2_view.tsv", 2, "8\t2.0\t\tb\r"),
    ]
    src, base = f"{scratch}/lines", f"{scratch}/land"
    arrival = F.lit(dt.datetime(2026, 11, 3, 4, 5, 6)).cast("timestamp")

    def run():
        run_to_end(
            land_log_stream(
                stream_parquet(spark, src, schemas.LOG_LINES), "views", f"{base}/landed", f"{base}/bad", f"{base}/ck", arrival
            )
        )

    feed(spark.createDataFrame(lines[:3], schemas.LOG_LINES), src, 1)
    run()
    run()
    feed(spark.createDataFrame(lines[3:], schemas.LOG_LINES), src, 1)
    run()
    from pyspark.sql import types as T

    schema = T.StructType(
        list(schemas.VIEW_RECORD.fields) + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    )
    landed = read_json(spark, f"{base}/landed", schema)
    assert rows_of(landed, ["file_name", "line_no", "device_type"]) == [
        ("h/views/1_view.tsv", 2, "mobile"), ("h/views/2_view.tsv", 2, None)]
    assert spark.read.json(f"{base}/bad").count() == 1
    hours = spark.read.json(f"{base}/landed").select("year", "month", "day", "hour").distinct().collect()
    assert [tuple(h) for h in hours] == [(2026, 11, 3, 4)]


def test_stream_of_landed_folders_picks_up_new_hours(spark, scratch):
    from clickguard.sinks.landing import land_by_arrival_hour
    from clickguard.sources.events import stream_landed_events

    def batch(hour, ids):
        ts = dt.datetime(2026, 11, 2, hour, 15)
        return spark.createDataFrame([(i, ts, "1", "1.0", "mobile", "a") for i in ids], schemas.VIEW_WIRE)

    root, out, ck = f"{scratch}/landed", f"{scratch}/out", f"{scratch}/ck"

    def run():
        q = (
            stream_landed_events(spark, root, "views", 1)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", ck)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    land_by_arrival_hour(batch(3, [1, 2]), root)
    run()
    land_by_arrival_hour(batch(4, [3]), root)
    run()
    got = spark.read.parquet(out)
    assert sorted(r.record_id for r in got.collect()) == [1, 2, 3]
    assert got.columns == [f.name for f in schemas.VIEW_WIRE.fields]


def test_dedupe_with_a_retry_horizon(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    t0 = dt.datetime(2026, 11, 2, 10, 0)
    rows = [(1, t0, "1", "1.0", "mobile", "a"), (1, t0 + dt.timedelta(minutes=5), "1", "1.0", "mobile", "a"),
            (2, t0, "2", "1.0", "mobile", "b")]
    feed(spark.createDataFrame(rows, schemas.VIEW_WIRE), src, 1)
    run_to_end(jobs.stream_dedupe(stream_parquet(spark, src, schemas.VIEW_WIRE), out, ck, retry_horizon="1 day"))
    feed(spark.createDataFrame([(2, t0 + dt.timedelta(hours=1), "2", "1.0", "mobile", "b")], schemas.VIEW_WIRE), src, 1)
    run_to_end(jobs.stream_dedupe(stream_parquet(spark, src, schemas.VIEW_WIRE), out, ck, retry_horizon="1 day"))
    assert sorted(r.record_id for r in spark.read.parquet(out).collect()) == [1, 2]


def test_replayed_landing_batch_replaces_its_own_output(spark, scratch):
    # Made-up log lines, one deliberately malformed.
    from clickguard.streaming.landing import land_batch

    ts = dt.datetime(2026, 11, 3, 4, 5, 6)
    lines = spark.createDataFrame(
        [("h/views/1_view.tsv", 2, "7\t1.0\tmobile\ta"), ("h/views/1_view.tsv", 3, "bad")], schemas.LOG_LINES
    ).withColumn("arrival_ts", F.lit(ts).cast("timestamp"))
    later = spark.createDataFrame([("h/views/2_view.tsv", 2, "8\t2.0\ttablet\tb")], schemas.LOG_LINES).withColumn(
        "arrival_ts", F.lit(ts).cast("timestamp")
    )
    landed, bad = f"{scratch}/landed", f"{scratch}/bad"
    land_batch(lines, 0, "views", landed, bad)
    land_batch(later, 1, "views", landed, bad)
    land_batch(lines, 0, "views", landed, bad)
    got = sorted((r.file_name, r.line_no) for r in spark.read.json(landed).collect())
    assert got == [("h/views/1_view.tsv", 2), ("h/views/2_view.tsv", 2)]
    assert spark.read.json(bad).count() == 1


def test_batches_of_a_stream_that_wrote_nothing_read_as_empty(spark, scratch):
    got = read_batches(spark, f"{scratch}/never_written", schemas.VIEW_WIRE)
    assert got.count() == 0 and got.columns == [f.name for f in schemas.VIEW_WIRE.fields]


def test_stream_table_reads_a_file_or_a_folder_table(spark, scratch, sf0001):
    from clickguard.sources.tables import read_table, stream_table

    spark.read.parquet(f"{sf0001}/review_log.parquet").repartition(3).write.parquet(f"{scratch}/review_log.parquet")
    for root in (sf0001, scratch):
        out, ck = f"{scratch}/out_{len(root)}", f"{scratch}/ck_{len(root)}"
        q = stream_table(spark, root, "review_log").writeStream.format("parquet").option("path", out).option(
            "checkpointLocation", ck
        ).trigger(availableNow=True).start()
        q.awaitTermination()
        assert spark.read.parquet(out).count() == read_table(spark, sf0001, "review_log").count()


def test_bounded_landing_batches_land_each_line_once(spark, scratch):
    from clickguard.sources.tables import stream_table

    def land(numbers):
        lines = [("logs/views/a.log", i, f"{i}\t1606824000.0\tmobile\t10.0.0.{i}") for i in numbers]
        feed(spark.createDataFrame(lines, schemas.LOG_LINES), f"{scratch}/log_lines.parquet", 3)
        stream = stream_table(spark, scratch, "log_lines", max_bytes_per_trigger=1)
        run_to_end(land_log_stream(stream, "views", f"{scratch}/landed", f"{scratch}/bad", f"{scratch}/ck"))

    land(range(2, 11))
    land(range(11, 20))
    landed = spark.read.json(f"{scratch}/landed")
    assert sorted(r.line_no for r in landed.collect()) == list(range(2, 20))
    assert landed.select("batch_id").distinct().count() == 6
