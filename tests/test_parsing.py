"""Parsing rules and text rules on odd values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.functions import is_blank, parse_epoch_s, parse_item_id, parse_stars, spam_reasons


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))


def apply(spark, fn, values):
    return [r[0] for r in one_column(spark, values).select(fn("v")).collect()]


def test_epoch_seconds(spark):
    values = ["1606826096.0", "1606826096.25", "NaN", "nan", "1606826096000", "", None, " 1793494600 ",
              "-1.5", "-2", "-0.0", "999999999999.9", "1000000000000", "0000000001.9", "1.", ".5", "+5", "1e9", "-" + "0" * 80 + "12.5"]
    expected = [1606826096, 1606826096, None, None, None, None, None, 1793494600,
                -2, -2, 0, 999999999999, None, 1, None, None, None, None, -13]
    assert apply(spark, parse_epoch_s, values) == expected


def test_item_ids(spark):
    values = ["7", " 17 ", "-3", "0", "", "n/a", "4.0", None, "9223372036854775807", "9223372036854775808", "00012"]
    expected = [7, 17, -3, 0, None, None, None, None, 9223372036854775807, None, 12]
    assert apply(spark, parse_item_id, values) == expected


def test_stars(spark):
    values = ["0", "9", " 3", "10", "4.5", "five", "-1", "", None]
    assert apply(spark, parse_stars, values) == [0, 9, 3, None, None, None, None, None, None]


def test_blank_counts_no_break_space(spark):
    values = [None, "", "  ", " ", "\t\n", " ", ".", "\U0001F600", " a "]
    assert apply(spark, is_blank, values) == [True, True, True, True, True, True, False, False, False]


# Made-up review titles and texts, spam and not.
@pytest.mark.parametrize(
    "title,text,reasons",
    [
        ("deal", "click here http://example.com", ["link", "phrase"]),
        ("WOW", "BEST THING EVER", ["shouting"]),
        ("ok", "fine $$$ really", ["symbols"]),
        ("ok", "fine $$ and !! ", []),
        (None, "Visit WWW.shop.example", ["link"]),
        ("Buy", "now or never", ["phrase"]),  # the joining space completes the phrase
        ("", "Free money inside", ["phrase"]),
        ("ABCDE", "fghij", []),
        ("ABCDEF", "ghij", ["shouting"]),
        (None, None, []),
    ],
)
def test_spam_rules(spark, title, text, reasons):
    schema = T.StructType([T.StructField("review_title", T.StringType()), T.StructField("review_text", T.StringType())])
    got = spark.createDataFrame([(title, text)], schema).select(spam_reasons().alias("r")).first().r
    assert got == reasons


def test_bucket_is_clock_hour_for_negative_epochs(spark):
    from clickguard.functions import bucket_start

    df = spark.createDataFrame([(-1,), (0,), (3599,), (3600,), (None,)], "e long")
    assert [r[0] for r in df.select(bucket_start("e", 3600)).collect()] == [-3600, 0, 0, 3600, None]


def test_utc_hour_parts_ignore_session_zone(spark):
    from clickguard.functions import utc_hour_parts

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        parts = utc_hour_parts(F.col("e"))
        row = spark.createDataFrame([(1793494600,)], "e long").select(*[v.alias(k) for k, v in parts.items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    import datetime as dt

    t = dt.datetime.fromtimestamp(1793494600, dt.timezone.utc)
    assert (row.year, row.month, row.day, row.hour) == (t.year, t.month, t.day, t.hour)


def test_scale_conf_sizes_partitions_from_input():
    from clickguard.session import scale_conf

    conf = scale_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_conf(1024, 8)["spark.sql.shuffle.partitions"]) == 16
