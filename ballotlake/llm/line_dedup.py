"""Removal of lines that repeat across documents.

The distinct lines are known by 128-bit hashes.  Those that occur in several
documents are indexed in shards: each shard has a minimal perfect hash and, by
its slots, compact arrays of fingerprints and keeping documents.
The lines of the documents are dealt to the shards and probe the arrays as they
stream past, so no lines are joined and a task holds one shard's arrays, however
often its lines occur.  A shard with a very frequent line is copied, and its
probes are spread over the copies."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.columns import unused
from ballotlake.llm.perfect_hash import PerfectHash, mix
from ballotlake.llm.slices import each_text
from ballotlake.session import materialize

MIN_CHARS = 10
SHARD_KEYS = 200_000
_WHITE = b" \t\n\v\f\r"


def _hashes(text: str, min_chars: int) -> list[bytes]:
    """Per line its key's hash; empty for keys under ``min_chars`` code points.

    A key is the line without white space at its ends, A-Z in lower case."""
    keys = [line.strip(_WHITE).lower() for line in text.encode().split(b"\n")]
    return [
        xxhash.xxh3_128_digest(k) if len(k) >= 4 * min_chars or len(k) >= min_chars and len(k.decode()) >= min_chars else b""
        for k in keys
    ]


def _line_keys(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per distinct key of each document: the hash as two numbers, and the document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(_hashes(t or "", min_chars)) - {b""} for t in each_text(batch["text"])]
            pairs = np.frombuffer(b"".join(h for each in found for h in each), "<i8").reshape(-1, 2)
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), [len(each) for each in found])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(ids)], ["high", "low", "doc_id"])

    return keys


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The index of one shard: a row of arrays in the order of the hash's slots."""
    high, low = rows["high"].to_numpy().view(np.uint64), rows["low"].to_numpy().view(np.uint64)
    seed = 0
    while np.unique(keys := high ^ mix(low, seed)).size < keys.size:
        seed += 1
    index = PerfectHash.build(keys)
    order = np.argsort(index.slots(keys))
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]], "seed": [seed], "hash": [index.to_bytes()],
        "fingerprints": [low[order].tobytes()], "owners": [rows["owner"].to_numpy()[order].astype("<i8").tobytes()],
    })


@dataclass(frozen=True)
class LineIndex:
    """The lines that occur in several documents: a row of arrays per shard.

    ``copies`` names the shards with very frequent lines, and over how many
    copies their probes are spread."""

    table: DataFrame
    shards: int
    copies: dict[int, int]


def build_line_index(docs: DataFrame, min_chars: int = MIN_CHARS, copy_rows: int = 2_000_000) -> LineIndex:
    """Index the lines that occur in at least two documents.

    ``docs`` has ``doc_id`` and ``text``; rows without a ``doc_id`` are not counted."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(_line_keys(min_chars), "high long, low long, doc_id long")
    repeated = materialize(
        lines.groupBy("high", "low")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("owner < last").drop("last")
    )
    n_lines, n_probes = repeated.agg(F.count("*"), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    shards = max(1, -(-n_lines // SHARD_KEYS))
    dealt = repeated.withColumn("shard", F.pmod("low", F.lit(shards)))
    # At most 10,000 shards can hold over a ten-thousandth of all occurrences each.
    limit = max(copy_rows, n_probes // 10_000)
    loads = dealt.groupBy("shard").agg(F.sum("n_docs").alias("n")).where(F.col("n") > limit).collect()
    table = dealt.groupBy("shard").applyInPandas(
        _build_shard, "shard long, seed long, hash binary, fingerprints binary, owners binary")
    return LineIndex(materialize(table), shards, {r["shard"]: -(-r["n"] // limit) for r in loads})


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers the probes of each shard and copy; the arrays come before their probes."""
    at, index, seed, fingerprints, owners = None, None, 0, None, None
    for batch in batches:
        shards, copies = batch["shard"].to_numpy(), batch["copy"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(shards) != 0) | (np.diff(copies) != 0), [True]]))
        for begin, end in zip(cuts[:-1], cuts[1:]):
            here = batch.slice(begin, end - begin)
            if (shards[begin], copies[begin]) != at:
                at, index = (shards[begin], copies[begin]), None
            if here["hash"][0].is_valid:
                index, seed = PerfectHash.from_bytes(here["hash"][0].as_py()), here["seed"][0].as_py()
                fingerprints = np.frombuffer(here["fingerprints"][0].as_py(), "<u8")
                owners = np.frombuffer(here["owners"][0].as_py(), "<i8")
                here = here.slice(1)
            if index is None or not here.num_rows:
                continue
            hashes = np.frombuffer(b"".join(here["line"].to_pylist()), "<u8").reshape(-1, 2)
            docs = here["docs"].to_pylist()
            slots = index.slots(hashes[:, 0] ^ mix(hashes[:, 1], seed))
            known = (slots >= 0) & (fingerprints[slots] == hashes[:, 1])
            ids = [np.frombuffer(docs[i], "<i8") for i in np.flatnonzero(known)]
            lines = np.repeat(np.flatnonzero(known), [len(x) for x in ids])
            ids = np.concatenate([*ids, np.array([], "<i8")])
            drop = ids != owners[slots[lines]]
            yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), here["line"].take(pa.array(lines[drop]))], ["doc_id", "line"])


def _probes(min_chars: int, shards: int, copies: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A probe per distinct key of a batch of documents, with all of them that hold it."""

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches):
            holders: dict[bytes, list[int]] = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), each_text(batch["text"])):
                for line in set(_hashes(text or "", min_chars)) - {b""}:
                    holders.setdefault(line, []).append(doc_id)
            lines = list(holders)
            shard = np.frombuffer(b"".join(lines), "<i8").reshape(-1, 2)[:, 1] % shards
            copy = [(holders[x][0] + n) % copies[s] if (s := int(k)) in copies else 0 for k, x in zip(shard, lines)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(copy, pa.int64()), pa.array(lines, pa.binary()), pa.array([np.array(d, "<i8").tobytes() for d in holders.values()], pa.binary())],
                ["shard", "copy", "line", "docs"],
            )

    return probes


def repeated_lines(docs: DataFrame, index: LineIndex, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line): hashes of the lines that a document loses, as another document keeps them."""
    probes = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        _probes(min_chars, index.shards, index.copies), "shard long, copy long, line binary, docs binary")
    busy = docs.sparkSession.createDataFrame(list(index.copies.items()), "shard long, copies long")  # 10,000 rows at most
    last = F.coalesce("copies", F.lit(1)) - 1
    arrays = index.table.join(F.broadcast(busy), "shard", "left").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long")))).drop("copies")
    return (
        arrays.unionByName(probes, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("hash").isNull())
        .mapInArrow(_probe, "doc_id long, line binary")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` also holds.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; shorter ones than ``min_chars`` code points always stay.  The
    document with the smallest ``doc_id`` keeps all its lines.  Adds ``n_lines`` (before)
    and ``n_dropped``, in place of columns of those names.

    A null text counts as one empty line, and becomes empty.  A row without a
    ``doc_id`` keeps its text.  Rows that share a ``doc_id`` are one document.  An
    empty table gives an empty one."""
    spare, lost = unused(docs, "holder"), unused(docs, "lost_lines")
    drops = repeated_lines(docs, build_line_index(docs, min_chars), min_chars).groupBy(F.col("doc_id").alias(spare)).agg(
        F.collect_set("line").alias(lost))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pa.Array, lost_lines: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, gone in zip(each_text(texts), lost_lines.to_pylist()):
            lines = (text or "").split("\n")
            left = lines
            if gone:
                gone = set(gone)
                left = [line for line, key in zip(lines, _hashes(text, min_chars)) if key not in gone]
            kept.append("\n".join(left))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    joined = docs.join(drops, docs["doc_id"] == F.col(spare), "left").withColumn(spare, keep("text", lost))
    return joined.withColumns({c: F.col(f"{spare}.{c}") for c in ("text", "n_lines", "n_dropped")}).drop(spare, lost)
