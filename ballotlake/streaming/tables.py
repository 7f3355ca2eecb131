"""Tables that streams append to, one batch at a time.

A batch is the partition ``batch_id=<name>`` of its table, written with Spark's dynamic partition overwrite.  A batch that
a restarted stream runs again replaces its own rows and no others, so nothing is lost or
repeated.  The name carries the id of the stream: two streams, or a stream started afresh, never
take each other's batches for their own.  Any reader of partitioned Parquet can read the tables."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, table: str, batch_id: str, sort_by: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write ``df`` as the partition ``batch_id`` of ``table``, in place of what it held.  ``options`` are those of Parquet files."""
    order = ["batch_id", *([sort_by] if sort_by else [])]
    named = df.withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions(*order)
    named.write.mode("overwrite").options(**(options or {})).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)


def write_batches(writes: list[tuple[DataFrame, str, str | None]], batch_id: str, options: dict[str, str] | None = None) -> None:
    """``write_batch`` for several (rows, table, sort_by) at once.

    The writes run as concurrent Spark jobs (small batches overlap their scheduling, large ones share the
    cluster).  Every write is awaited and the first failure is raised, so the batch fails as a whole and the
    stream runs it again."""
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        done = [pool.submit(write_batch, rows, table, batch_id, key, options) for rows, table, key in writes]
    for future in done:
        future.result()


def batches_of(spark: SparkSession, table: str) -> set[str]:
    """The names of a table's batches; none if nothing was ever written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return {name.removeprefix("batch_id=") for name in names if name.startswith("batch_id=")}


def read_batches(spark: SparkSession, table: str, schema: StructType, batches: set[str] | None = None) -> DataFrame:
    """The rows of a table, or of some of its batches, with its declared columns; none if nothing was ever written."""
    if not batches_of(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table)
    return (rows if batches is None else rows.where(F.col("batch_id").isin(*batches))).select(*schema.fieldNames())


def stream_batch(spark: SparkSession, checkpoint: str, number: int) -> str:
    """The name of a stream's batch: the id that the stream keeps in its checkpoint, and the batch's number."""
    metadata = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return f"{json.loads(metadata)['id']}-{number}"


def only(path: str) -> str:
    """A pattern that matches ``path`` alone; file streams take a single file by a pattern only."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
