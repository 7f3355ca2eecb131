"""A store of token ids with constant-time access by document.

The store is a folder of Parquet files.  A row is a shard: the raw ids of some
consecutive documents, and an index of them.  The index is a minimal perfect hash of
the document keys with, by its slots, the offsets of the documents and fingerprints
of their keys.  Documents are stored in ascending order of ``doc_id``."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.perfect_hash import PerfectHash, mix
from ballotlake.llm.slices import give_back_memory
from ballotlake.llm.tokens import Encoder

SHARD_TOKENS = 2_000_000
_NO_KEY = -(2**63)
_SCHEMA = (
    "part long, part_start long, n_tokens long, first_key long, last_key long, width int, ids binary, "
    "keys binary, ends binary, hash binary, fingerprints binary, numbers binary"
)
_COLUMNS = ["part_start", "width", "ids", "keys", "ends", "hash", "fingerprints", "numbers"]


def _shard_row(part: int, start: int, keys: list[int | None], documents: list[np.ndarray]) -> pa.RecordBatch:
    """Some documents as a row.  Ids take two bytes where all of them fit, else four.

    The hash indexes the first document of each key."""
    ids = np.concatenate(documents)
    width = 4 if ids.max() > 0xFFFF else 2
    order = np.array([_NO_KEY if k is None else k for k in keys], dtype=np.int64)
    distinct, numbers = np.unique(order, return_index=True)
    distinct, numbers = distinct[distinct != _NO_KEY], numbers[distinct != _NO_KEY]
    index = PerfectHash.build(distinct.view(np.uint64))
    by_slot = np.argsort(index.slots(distinct.view(np.uint64)))
    values = {
        "part": part, "part_start": start, "n_tokens": ids.size, "first_key": distinct[0] if distinct.size else None,
        "last_key": distinct[-1] if distinct.size else None, "width": width, "ids": ids.astype(f"<u{width}").tobytes(),
        "keys": order.astype("<i8").tobytes(), "ends": np.cumsum([d.size for d in documents]).astype("<i8").tobytes(),
        "hash": index.to_bytes(), "fingerprints": mix(distinct.view(np.uint64), 99)[by_slot].astype("<u4").tobytes(),
        "numbers": numbers[by_slot].astype("<i4").tobytes(),
    }
    kinds = {**dict.fromkeys(values, pa.binary()), **dict.fromkeys(["part", "part_start", "n_tokens", "first_key", "last_key"], pa.int64()), "width": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[c]) for c, v in values.items()], list(values))


def _write_shards(tokenizer: str, shard_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start, held = Encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        documents: list[np.ndarray] = []
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for ids, offsets in encode.documents(batch["text"]):
                for begin, end in zip(offsets[:-1], offsets[1:]):
                    if held and held + end - begin > shard_tokens:
                        yield _shard_row(part, start, keys, documents)
                        start, held, keys, documents = start + held, 0, [], []
                    keys.append(next(doc_ids))
                    documents.append(ids[begin:end])
                    held += int(end - begin)
        if held:
            yield _shard_row(part, start, keys, documents)
        del encode
        give_back_memory()

    return write


def write_token_store(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a new store at ``path``.

    Each document ends with the end-of-document id; a null text is an empty one.
    Documents without a ``doc_id`` come first and can only be read in order, as can
    all but the first of those that share one.  An empty table gives an empty store."""
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_write_shards(tokenizer, shard_tokens), _SCHEMA)
        .write.option("compression", "zstd").parquet(path)
    )


class Shard:
    """Access to the documents of a shard, given its row."""

    def __init__(self, row: dict):
        self._ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.ends = np.frombuffer(row["ends"], "<i8")
        self._hash = PerfectHash.from_bytes(row["hash"])
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self._numbers = np.frombuffer(row["numbers"], "<i4")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Per key the number of its first document in the shard, or -1."""
        if not self._numbers.size:
            return np.full(len(keys), -1)
        keys = np.asarray(keys, dtype=np.int64).view(np.uint64)
        slots = self._hash.slots(keys)
        known = (slots >= 0) & (self._fingerprints[slots] == mix(keys, 99).astype("<u4"))
        numbers = np.where(known, self._numbers[slots], -1)
        return np.where(self.keys[numbers] == keys.view(np.int64), numbers, -1)

    def start(self, number: int) -> int:
        return int(self.ends[number - 1]) if number else 0

    def ids(self, number: int) -> np.ndarray:
        """The ids of a document, as unsigned 32-bit numbers."""
        return self._ids[self.start(number) : self.ends[number]].astype("<u4")


def _documents(batches: Iterator[pa.RecordBatch], wanted: Sequence[int] | None, with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard, rows = Shard(row), []
            if wanted is None:
                numbers = shard.find(shard.keys)
                again = np.concatenate([[False], shard.keys[1:] == shard.keys[:-1]])
                numbers = np.where(again | (numbers < 0), np.arange(numbers.size), numbers)
            else:
                numbers = shard.find(np.array(wanted, dtype=np.int64))
            for n in numbers[numbers >= 0].tolist():
                ids, key = shard.ids(n), int(shard.keys[n])
                data = ids.tobytes()
                rows.append((None if key == _NO_KEY else key, row["base"] + row["part_start"] + shard.start(n), ids.size, zlib.crc32(data), data if with_ids else None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.binary()])], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_store(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of a store: all of them, or those named in ``doc_ids``, a list that fits in a task.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and
    ``ids`` as little-endian unsigned 32-bit numbers (null without ``with_ids``).  Named documents
    are looked up through the index of the shards whose key range holds them."""
    store = spark.read.schema(_SCHEMA).parquet(path)
    # One number per writing task.
    parts = sorted(store.groupBy("part").agg(F.sum("n_tokens")).collect())
    base, bases = 0, []
    for part, n_tokens in parts:
        bases.append((part, base))
        base += n_tokens
    shards = store.join(F.broadcast(spark.createDataFrame(bases, "part long, base long")), "part")
    if doc_ids is not None:
        wanted = F.split(F.lit(",".join(map(str, doc_ids))), ",").try_cast("array<long>")
        shards = shards.where(F.exists(wanted, lambda k: k.between(F.col("first_key"), F.col("last_key"))))
    return shards.select("base", *_COLUMNS).mapInArrow(
        lambda batches: _documents(batches, doc_ids, with_ids), "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
