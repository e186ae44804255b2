"""A keyed table that streaming jobs upsert into, batch by batch.

Each micro-batch writes the new values of the keys it touched into its own
slice (``batch_id=N``), overwriting that slice if the batch is replayed after
a failure, so a replay is idempotent. Readers take, per key, the row of the
newest batch. This is merge-on-read: writes stay append-only and never
rewrite the table, and the latest-row selection is one aggregation that is
partially applied per task.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UpsertTable:
    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType):
        self.path = path
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows (one per touched key)."""
        (batch.select(*[f.name for f in self.schema.fields])
              .write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}")))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: for each key, its row from the newest batch."""
        log_schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        # The table may lie in a store that only Spark's file systems reach.
        if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return spark.createDataFrame([], self.schema)
        log = spark.read.schema(log_schema).parquet(self.path)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])
