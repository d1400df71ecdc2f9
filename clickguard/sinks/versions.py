"""Tables that are replaced as a whole, without a moment in which readers find half of one.

Every write makes a new folder ``version=<n>`` under the table's path. Readers take the last one
that was completed, so a write that fails changes nothing. Old versions stay until their owner
removes them. One writer at a time.
"""

from pyspark.sql import DataFrame, SparkSession

from clickguard.sinks.files import path_exists


def completed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completed versions under ``path``, ascending."""
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [status.getPath().getName() for status in found]
    numbers = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    return sorted(n for n in numbers if path_exists(spark, f"{path}/version={n}/_SUCCESS"))


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The last completed version of the table at ``path``, or None if there is none."""
    versions = completed_versions(spark, path)
    return spark.read.parquet(f"{path}/version={versions[-1]}") if versions else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path``; it may be made from the one before."""
    spark = df.sparkSession
    last = (completed_versions(spark, path) or [0])[-1]
    df.write.mode("overwrite").parquet(f"{path}/version={last + 1}")
    return read_version(spark, path)
