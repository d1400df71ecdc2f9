"""Raw tab-separated log files, as lines or as files.

Lines are split on every tab with no quote handling and no trimming, after one
final carriage return is removed; the first line of each file is its header.
A line with the wrong number of fields is kept aside as corrupt rather than
guessed at. All of it is built-in column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard import schemas

VIEWS_MARK = "/views/"
REVIEWS_MARK = "/reviews/"


def kind_fields(kind: str) -> list[str]:
    if kind == "views":
        return schemas.VIEW_FIELDS
    if kind == "reviews":
        return schemas.REVIEW_FIELDS
    raise ValueError(f"unknown log kind {kind!r}")


def kind_mark(kind: str) -> str:
    return VIEWS_MARK if kind == "views" else REVIEWS_MARK


def clean_line(c="line") -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\r\z", "")


def data_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Data lines of one log kind: header (line 1) and empty lines skipped.

    Adds ``text`` (the cleaned line) and ``fields`` (its tab-split parts).
    """
    return (
        lines.where(F.col("file_name").contains(kind_mark(kind)))
        .where(F.col("line_no") != 1)
        .withColumn("text", clean_line("line"))
        .where(F.col("text") != "")
        .withColumn("fields", F.split(F.col("text"), "\t", -1))
    )


def _field(i: int) -> Column:
    return F.nullif(F.col("fields")[i], F.lit(""))


def split_log_lines(lines: DataFrame, kind: str, extra: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, malformed lines) of one log kind.

    Records carry ``file_name, line_no`` and the kind's fields, an empty field
    giving NULL; malformed lines are ``file_name, line_no, line``. Columns
    named in ``extra`` are carried along on both.
    """
    fields = kind_fields(kind)
    extra = extra or []
    d = data_lines(lines, kind)
    ok = F.size("fields") == len(fields)
    records = d.where(ok).select("file_name", "line_no", *[_field(i).alias(n) for i, n in enumerate(fields)], *extra)
    bad = d.where(~ok).select("file_name", "line_no", "line", *extra)
    return records, bad


def read_tsv_lines(lines: DataFrame, kind: str = "views", header: list[str] | None = None) -> DataFrame:
    """Log lines as positional columns plus ``corrupt_record`` for lines of the wrong width."""
    fields = kind_fields(kind)
    names = header or (schemas.VIEW_TSV_HEADER if kind == "views" else schemas.REVIEW_TSV_HEADER)
    d = data_lines(lines, kind)
    ok = F.size("fields") == len(fields)
    return d.select(
        "file_name",
        "line_no",
        *[F.when(ok, _field(i)).alias(n) for i, n in enumerate(names)],
        F.when(~ok, F.col("text")).alias("corrupt_record"),
    )


def tsv_to_json(lines: DataFrame, kind: str = "reviews") -> DataFrame:
    """Each well-formed data line as a JSON object of named strings: ``file_name, line_no, json``.

    A key whose field is empty is left out, as the log shipper does.
    """
    records, _ = split_log_lines(lines, kind)
    fields = kind_fields(kind)
    return records.select(
        "file_name", "line_no", F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("json")
    )


def _file_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Fields by position of ``value``, a line of a log file; ``_corrupt_record`` has lines of the wrong width.

    Lines are read as text: a CSV reader would skip those that hold only tabs,
    which are records with all fields empty. Header and empty lines are left out.
    """
    fields = kind_fields(kind)
    header = "\t".join(schemas.VIEW_TSV_HEADER if kind == "views" else schemas.REVIEW_TSV_HEADER)
    d = lines.select(clean_line("value").alias("text")).where(~F.col("text").isin("", header))
    d = d.withColumn("fields", F.split("text", "\t", -1))
    ok = F.size("fields") == len(fields)
    return d.select(*[F.when(ok, _field(i)).alias(n) for i, n in enumerate(fields)], F.when(~ok, F.col("text")).alias("_corrupt_record"))


def read_tsv_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read tab-separated log files directly: header skipped, fields by position, malformed lines flagged."""
    return _file_lines(spark.read.text(path, lineSep="\n"), kind)


def stream_tsv_files(spark: SparkSession, path: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pick up new tab-separated log files under ``path`` as a stream, with :func:`read_tsv_files`'s rules."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _file_lines(reader.text(path), kind)
