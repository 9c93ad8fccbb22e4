"""A Parquet table with one row for each key, brought up to date by streams.

The table is partitioned by buckets of its keys. A batch rewrites only the buckets that it
touches: their rows and the batch's are merged into a staged copy, which then replaces them.
If a run dies in between, the complete staged copy is put in place when the batch is run
again, so nothing is lost or merged twice. Readers see plain rows and need no clean-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaterank.sources.tables import exists

BUCKETS = 64


class KeyedTable:
    """The table at ``path`` with the columns of ``schema``, unique by ``keys``.

    ``bucket_by`` names the keys that choose the bucket: rows that tend to change together
    should share it. Use more ``buckets`` for larger tables; the number must stay the same.
    """

    def __init__(self, path: str, schema: str, keys: list[str], bucket_by: list[str], buckets: int = BUCKETS):
        self.path, self.schema, self.keys = path, schema, keys
        self.bucket_by, self.buckets = bucket_by, buckets

    def bucket(self) -> Column:
        return F.pmod(F.hash(*self.bucket_by), F.lit(self.buckets))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, with their ``bucket``."""
        if not exists(spark, self.path):
            return spark.createDataFrame([], f"{self.schema}, bucket int")
        return spark.read.schema(f"{self.schema}, bucket int").parquet(self.path)

    def rows_of(self, batch: DataFrame) -> DataFrame:
        """Rows that share a bucket with a row of ``batch``."""
        buckets = [row[0] for row in batch.select(self.bucket()).distinct().collect()]
        return self.read(batch.sparkSession).where(F.col("bucket").isin(buckets))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Put the rows of ``batch`` in the place of those with the same keys."""
        spark = batch.sparkSession
        staged = f"{self.path}-staged/{batch_id}"
        own = not exists(spark, f"{staged}/_SUCCESS")
        if own:
            new = batch.dropDuplicates(self.keys).withColumn("bucket", self.bucket())
            kept = self.rows_of(batch).join(new.select(*self.keys), self.keys, "left_anti")
            merged = kept.unionByName(new).repartition("bucket", F.pmod(F.hash(*self.keys), F.lit(8)))
            merged.write.mode("overwrite").partitionBy("bucket").parquet(staged)
        ready = spark.read.schema(f"{self.schema}, bucket int").parquet(staged)
        writer = ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(self.path)
        if own:
            path = spark._jvm.org.apache.hadoop.fs.Path(staged)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``merge`` as the sink of a stream."""
        batch = batch.persist()
        if not batch.isEmpty():
            self.merge(batch, batch_id)
        batch.unpersist()
