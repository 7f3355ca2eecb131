"""Packing of tokenised documents into training sequences of fixed capacity.

Only the lengths of the pieces matter, and there are no more of them than the
capacity has tokens.  So the plan is made on the histogram of lengths: it says how
often which lengths share a sequence.  The pieces then take their places by their
rank within their length, on all executors."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ballotlake.llm.slices import give_back_memory
from ballotlake.llm.tokens import Encoder
from ballotlake.session import materialize

CAPACITY = 1024


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, and how many such sequences there are.

    The longest piece left opens a sequence.  Its gap is filled exactly where the
    sums of one, two or three available lengths allow it; else by the longest
    piece that fits, and the gap that remains is looked up again.  Every pattern
    is repeated for as long as its lengths last."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n

    def filling(free: np.ndarray, gap: int) -> list[int]:
        """One to three available lengths whose sum is the gap, longest first; else none."""
        if free[gap]:
            return [gap]
        some = np.flatnonzero(free[:gap])
        pairs = some[(some * 2 >= gap) & (free[gap - some] > 0)]
        pairs = pairs[(pairs * 2 != gap) | (free[pairs] > 1)]
        if pairs.size:
            return [int(pairs[-1]), gap - int(pairs[-1])]
        for first in some[::-1]:
            rest = gap - first
            if first * 3 < gap:
                break
            second = some[(some <= first) & (some * 2 >= rest) & (some < rest)]
            second = second[free[rest - second] > 0]
            for b in second[::-1]:
                need = Counter([int(first), int(b), int(rest - b)])
                if all(free[k] >= n for k, n in need.items()):
                    return sorted(need.elements(), reverse=True)
        return []

    plan = []
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        pattern, gap, free = [longest], capacity - longest, left.copy()
        free[longest] -= 1
        while gap:
            found = filling(free, gap)
            if not found:
                fits = np.flatnonzero(free[: gap + 1])
                if not fits.size:
                    break
                best = int(fits[-1])
                found = [best]
            for length in found:
                free[length] -= 1
            gap -= sum(found)
            pattern += found
        need = Counter(pattern)
        times = min(int(left[k]) // n for k, n in need.items())
        for k, n in need.items():
            left[k] -= n * times
        plan.append((pattern, times))


def _cut(tokenizer: str, capacity: int, keep_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces of each document, numbered within this task by length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = Encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            doc, doc_ids = 0, batch["doc_id"].to_pylist()
            for ids, offsets in encode.documents(batch["text"]):
                rows = []
                for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    first = (end - begin - 1) % capacity + 1
                    for piece, to in enumerate(range(begin + first, end + 1, capacity)):
                        at = max(begin, to - capacity)
                        data = ids[at:to].tobytes()
                        length = to - at
                        rows.append((doc_ids[doc], piece, at - begin, length, zlib.crc32(data), task, seen[length], data if keep_ids else None))
                        seen[length] += 1
                    doc += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 7, pa.binary()])],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"])
        del encode
        give_back_memory()

    return cut


def _place(plan: list[tuple[list[int], int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sequence and offset of each piece, from its rank among all pieces of its length."""
    taken: Counter = Counter()
    places, first = [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            places.append((length, taken[length], first, offset))
            taken[length] += times
            offset += length
        first += times
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    keys = table[:, 0] * 2**50 + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, length * 2**50 + rank, "right") - 1
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["sequence_id"] = pa.array(table[at, 2] + rank - table[at, 1])
            columns["offset"] = pa.array(table[at, 3])
            yield pa.RecordBatch.from_pydict({c: columns[c] for c in columns if c != "rank"})

    return place


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every token of ``docs`` placed in a sequence of at most ``capacity`` tokens.

    Each document ends with the end-of-document id.  Only longer ones are cut,
    into pieces of ``capacity`` tokens of which the first may be shorter.  Returns
    per piece: ``doc_id``, ``piece``, ``start`` in its document, ``length``, ``ids_crc32``, its
    ``sequence_id`` and its ``offset`` there; with ``keep_ids`` also ``ids``, as little-endian
    unsigned 32-bit numbers.

    A null text is an empty one and yields one piece, the end id.  Rows with a null
    or repeated ``doc_id`` are packed like any others.  Other columns are left out.
    An empty table gives an empty one."""
    kind = "doc_id long, piece long, start long, length long, ids_crc32 long, task long, rank long, ids binary"
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer, capacity, keep_ids), kind))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # One row per length: at most ``capacity``.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    ranked = pieces.join(counts.withColumn("before", F.coalesce(before, F.lit(0))).drop("n"), ["length", "task"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    return ranked.select(*columns, (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(
        _place(plan_sequences(histogram, capacity)),
        "doc_id long, piece long, start long, length long, ids_crc32 long, " + "ids binary, " * keep_ids + "sequence_id long, offset long")
