"""Session-level helpers: shared work folders, table paths and sized broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

# Most rows and bytes a derived lookup side may have for a job to hint a
# broadcast join.  Beyond either the join is left to the planner (sort-merge, or a
# runtime broadcast chosen by adaptive execution from measured sizes).
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 << 20
# Rows a task can group in memory, several steps in a row included.
ROWS_PER_TASK = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Intermediate tables, job outputs without an explicit destination and
    streaming progress all live below it, so an executor lost mid-job never
    takes state with it.  A session without that setting gets an error
    rather than a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    return f"{shared_dir(spark)}/junctura/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only after proving that its rows and their bytes stay within the limits.

    Every value counts 8 bytes, those of variable length the bytes of their
    text as well.  Above a limit the DataFrame is returned unhinted, and the
    planner falls back to a shuffled join.
    """
    fixed = (NumericType, BooleanType, DateType, TimestampType)
    long_ones = [F.octet_length(F.col(f"`{f.name}`").cast("string")) for f in df.schema if not isinstance(f.dataType, fixed)]
    width = sum((F.coalesce(size, F.lit(0)) for size in long_ones), F.lit(8 * len(df.columns)).cast("bigint"))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def deal_out(rows: DataFrame, keys: list[str], total: int | None = None) -> DataFrame:
    """Bring rows with equal ``keys`` together, in parts that stay small however many rows there are.

    Later grouping by these and further columns needs no other shuffle.
    ``total`` is the number of rows or an upper bound of it, if known.
    """
    parts = -(-(rows.count() if total is None else total) // ROWS_PER_TASK)
    few = parts <= rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(*keys) if few else rows.repartition(parts, *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()



def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for a table several branches reuse.

    The rows are written as Parquet below the shared folder and read back, so
    a lost executor does not force the upstream work to be redone, and each
    reader takes only the columns it needs.
    """
    path = fresh_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
