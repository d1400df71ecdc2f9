"""Item exports: JSON objects written back to back with no separator.

Spark's JSON reader stops after the first object of such a file, so each body
is cut into objects with a pattern that understands JSON strings (braces,
quotes and backslashes inside a string do not end an object), and each object
is then decoded with ``from_json``. Possessive quantifiers keep the match linear.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard import schemas

# One flat JSON object: non-string characters or complete strings, then '}'.
OBJECT_PATTERN = '\\{(?:[^{}"]++|"(?:[^"\\\\]++|\\\\.)*+")*+\\}'


def split_concatenated_json(bodies: DataFrame, schema=schemas.ITEMS, body_col: str = "body") -> DataFrame:
    """One row per object across all bodies, with ``file_name`` and the decoded fields."""
    objects = bodies.select(
        "file_name", F.explode(F.regexp_extract_all(F.col(body_col), F.lit(OBJECT_PATTERN), 0)).alias("obj")
    )
    decoded = objects.select("file_name", F.from_json("obj", schema).alias("o"))
    return decoded.select("file_name", *[F.col(f"o.{f.name}").alias(f.name) for f in schema.fields])


def read_concatenated_json(spark: SparkSession, path: str, schema=schemas.ITEMS) -> DataFrame:
    """Read separator-less JSON files from ``path``, one row per object."""
    bodies = spark.read.option("wholetext", "true").text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("body")
    )
    return split_concatenated_json(bodies, schema)
