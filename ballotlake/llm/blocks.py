"""Groups of rows compared all with all, in blocks of bounded size.

A group of more than ``size`` rows is dealt into parts, and each part meets itself and each
other one in a block of its own.  So the largest group spreads over many tasks, and no
task holds more than two parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = ["group", "first", "second"]


def dealt(rows: DataFrame, by: str, size: int) -> DataFrame:
    """``rows`` with a ``group``, sorted into blocks: ``first`` and ``second`` are the parts that meet in a block, and ``part`` is the row's own.

    Rows of a group are dealt into parts by the column ``by``."""
    large = rows.groupBy("group").agg(F.count("*").alias("rows")).where(F.col("rows") > size)
    parts = F.coalesce(F.ceil(F.col("rows") / size), F.lit(1)).cast("int")
    split = (
        rows.join(large, "group", "left").withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(by), "parts").cast("int"))
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*rows.columns, "part", F.least("part", "meets").alias("first"), F.greatest("part", "meets").alias("second"))
    )
    return split.repartition(*BLOCK).sortWithinPartitions(*BLOCK)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The blocks of ``dealt`` rows, one after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = np.zeros(batch.num_rows, bool)
        for name in BLOCK:
            column = batch[name]
            starts[1:] |= pc.not_equal(column.slice(1), column.slice(0, batch.num_rows - 1)).to_numpy(zero_copy_only=False)
            starts[0] |= bool(held) and column[0].as_py() != held[-1][name][-1].as_py()
        edges = [0, *(np.flatnonzero(starts[1:]) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if held and (start or starts[0]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
