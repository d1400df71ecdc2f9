"""Shared copies of the logs: codes in place of addresses, everything else as before."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from clickguard.operators.addresses import address_code, hide_addresses, key_table
from clickguard.plans import detection, filtering
from clickguard.plans.sharing import share_logs_without_addresses, write_shared_copies
from clickguard.sources.tables import read_table

KEY = b"made up for this test, 32 bytes."


def test_codes_are_keyed_hashes_of_the_exact_text(spark):
    ips = ["10.0.0.1", "10.0.0.1 ", "", "Unknown", "unknown", "ünï", None]
    rows = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = [r.code for r in rows.select(address_code(F.col("ip"), key_table(spark, KEY)).alias("code")).collect()]
    assert got == [None if ip is None else hmac.new(KEY, ip.encode(), hashlib.sha256).hexdigest() for ip in ips]


def test_short_keys_are_refused(spark):
    with pytest.raises(ValueError):
        key_table(spark, b"short")


def test_the_key_is_in_no_plan_and_no_file(spark, sf0001, scratch):
    shown = hide_addresses(read_table(spark, sf0001, "view_log"), key_table(spark, KEY))
    shown.collect()
    block = KEY.ljust(64, b"\0")
    forms = [KEY] + [bytes(b ^ pad for b in block) for pad in (0x36, 0x5C)]
    text = shown._jdf.queryExecution().toString().lower()
    assert not any(form.hex()[:32] in text for form in forms)
    write_shared_copies(spark, sf0001, scratch, KEY)
    for folder, _, names in os.walk(scratch):
        for name in names:
            with open(os.path.join(folder, name), "rb") as f:
                data = f.read()
            assert not any(form[:32] in data for form in forms)


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_jobs_give_the_same_on_shared_copies(spark, request, scratch, dataset):
    root = request.getfixturevalue(dataset)
    write_shared_copies(spark, root, scratch, KEY)
    for table in ("view_log", "review_log", "ip_blocklist"):
        before, after = read_table(spark, root, table), read_table(spark, scratch, table)
        assert before.columns == after.columns
        assert before.drop("ip").exceptAll(after.drop("ip")).isEmpty() and before.count() == after.count()
        assert before.select("ip").where("ip is not null").intersect(after.select("ip")).isEmpty()
    kept = [sorted(r.record_id for r in filtering.filter_blocked_views(spark, r).collect()) for r in (root, scratch)]
    assert kept[0] == kept[1]
    flagged = [detection.suspicious_ips_per_second(spark, r).count() for r in (root, scratch)]
    assert flagged[0] == flagged[1]


def test_every_row_is_listed(spark, odd):
    got = {r.source: r["count"] for r in share_logs_without_addresses(spark, odd).groupBy("source").count().collect()}
    tables = {"views": "view_log", "reviews": "review_log", "blocklist": "ip_blocklist"}
    assert got == {source: read_table(spark, odd, table).count() for source, table in tables.items()}
