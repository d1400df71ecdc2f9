"""Intermediate tables of one job in the shared folder that the cluster names."""

from pyspark.sql import DataFrame, SparkSession

from clickguard.session import work_folder


class Scratch:
    """Writes tables of one run and, at the end, removes those that the result does not read.

    A written table cuts the lineage: after the loss of an executor, later steps
    read it again instead of repeating what came before.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.made = spark, work_folder(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.made += 1
        path = f"{self.folder}/{self.made}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Write the result and remove the tables written before it."""
        before = self.made
        out = self.keep(df)
        self._remove(range(1, before + 1))
        return out

    def clear(self) -> None:
        """Remove all tables of the run, once nothing reads them any more."""
        self._remove(range(1, self.made + 1))

    def _remove(self, numbers: range) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for k in numbers:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{k}")
            path.getFileSystem(conf).delete(path, True)
