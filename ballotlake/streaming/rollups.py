"""Rollup maintenance from the vote log read as a stream.

Exact distinct state cannot be kept by a streaming aggregation, and a
watermark would drop the late votes that must still count.  So every
micro-batch writes the partial states of its own votes as batch ``<n>`` of each
rollup (a batch that runs again replaces its own) and readers merge all
batches with set union, ``min`` and sketch union.  A late vote simply lands in
a later batch and can move a first-vote time earlier when merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import rollups
from .ingest import FILES_PER_BATCH
from .tables import only, stream_batch


def vote_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(schemas.VOTES).option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(only(path))


def start_rollup_maintenance(votes: DataFrame, rollup_root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Start the query that adds each batch's partial rollup states under ``rollup_root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        months = rollups.voter_months(batch).persist()
        try:
            months.count()   # fill the cache once before the four writes read it concurrently
            rollups.write_states(rollups.states_of(months), rollup_root, stream_batch(batch.sparkSession, checkpoint, batch_id))
        finally:
            months.unpersist()

    return (
        votes.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_rollup_maintenance(spark: SparkSession, source: str, rollup_root: str, checkpoint: str,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    query = start_rollup_maintenance(vote_stream(spark, source, max_files_per_trigger), rollup_root, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
