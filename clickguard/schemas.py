"""Wire and typed schemas of the clickstream tables.

Landed records carry every field as a string (the log shipper's JSON); typed
tables hold parsed integers. Declaring the schemas avoids an inference pass over
the input and keeps types stable across runs.
"""

from pyspark.sql import types as T

# Fields of the raw tab-separated logs, in file order.
VIEW_FIELDS = ["item_id", "date_timestamp", "device_type", "ip"]
REVIEW_FIELDS = VIEW_FIELDS + ["review_title", "review_text", "stars"]
# Header names written at the top of each log file.
VIEW_TSV_HEADER = ["item_id", "timestamp", "device_type", "ip"]
REVIEW_TSV_HEADER = VIEW_TSV_HEADER + ["review_title", "review_text", "stars"]

ITEM_FIELDS = ["item_id", "title", "description", "category"]


def _strings(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


DELIVERY_FIELDS = [
    T.StructField("record_id", T.LongType(), True),
    T.StructField("arrival_ts", T.TimestampType(), True),
]

# Landed records: delivery metadata plus the shipper's string fields.
VIEW_WIRE = T.StructType(DELIVERY_FIELDS + _strings(VIEW_FIELDS))
REVIEW_WIRE = T.StructType(DELIVERY_FIELDS + _strings(REVIEW_FIELDS))

# Records as the shipper writes them, without delivery metadata.
VIEW_RECORD = T.StructType(_strings(VIEW_FIELDS))
REVIEW_RECORD = T.StructType(_strings(REVIEW_FIELDS))

ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)

BLOCKLIST = T.StructType(
    [
        T.StructField("ip", T.StringType(), True),
        T.StructField("listed_at", T.TimestampType(), True),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

REVIEW_LABELS = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("is_spam", T.BooleanType(), True),
        T.StructField("labelled_at", T.TimestampType(), True),
    ]
)

ITEM_DUMP = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Folder columns of the landing layout (UTC arrival hour) and of event-hour layouts.
HOUR_PARTS = ["year", "month", "day", "hour"]

# Timestamp layout for JSON output that keeps microseconds and the offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
