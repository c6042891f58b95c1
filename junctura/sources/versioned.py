"""Batch-versioned state tables for incremental and streaming jobs.

Each state table lives in ``<root>/<name>/batch=<id>`` as Parquet, written
in full for every batch that changes it, and a batch becomes visible only
once its marker ``<root>/_commits/<id>`` exists.  Readers always take the
versions of the last committed batch, so a job that stops between writing
a table and committing simply redoes that batch on restart: the rewrite of
``batch=<id>`` replaces the partial one, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from junctura.runtime import list_dir, path_exists, write_text_file

COMMITS = "_commits"


class BatchState:
    """State tables of one job below ``root``, read and written per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def last_committed(self) -> int | None:
        ids = [int(n) for n in list_dir(self.spark, f"{self.root}/{COMMITS}") if n.isdigit()]
        return max(ids) if ids else None

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.root}/{COMMITS}/{batch_id}")

    def _version_of(self, name: str, upto: int | None) -> int | None:
        if upto is None:
            return None
        versions = []
        for entry in list_dir(self.spark, f"{self.root}/{name}"):
            if entry.startswith("batch="):
                vid = int(entry.split("=", 1)[1])
                if vid <= upto and path_exists(self.spark, f"{self.root}/{name}/{entry}/_SUCCESS"):
                    versions.append(vid)
        return max(versions) if versions else None

    def read(self, name: str, schema: StructType, upto: int | None = None) -> DataFrame:
        """The table as of the last committed batch (or ``upto``); empty before any."""
        committed = self.last_committed() if upto is None else upto
        version = self._version_of(name, committed)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={version}")

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def read_parts(self, name: str, schema: StructType, upto: int | None) -> DataFrame:
        """The rows of all batches up to ``upto``, for a table whose batches hold parts, not versions."""
        if upto is None or self._version_of(name, upto) is None:
            return self.spark.createDataFrame([], schema)
        parts = StructType([*schema.fields, StructField("batch", LongType(), True)])
        return self.spark.read.schema(parts).parquet(f"{self.root}/{name}").filter(F.col("batch") <= upto).drop("batch")

    def commit(self, batch_id: int) -> None:
        write_text_file(self.spark, f"{self.root}/{COMMITS}/{batch_id}", str(batch_id))
