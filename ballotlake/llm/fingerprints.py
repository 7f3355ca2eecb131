"""Fingerprints of texts that share what the texts share, wherever it stands in them.

A text is parsed into phrases by deterministic coin tossing: each symbol is labelled
by the lowest bit in which it differs from the symbol before it, and phrases start
where the labels peak.  Where a phrase starts depends on a few symbols around it
alone, so equal passages get equal phrases except at their edges.  Phrases are named
by hashes and parsed again, level by level.  A fingerprint keeps the smallest names
of each of three levels, which estimate how many phrases two texts share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.perfect_hash import mix
from ballotlake.llm.slices import each_text

LEVELS = (2, 3, 4)
KEPT = 32
_RUN_CHARS = 1_000_000
_FIRST = -(2**63)


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before, plus that bit's value: less than 128."""
    one = symbols.dtype.type(1)
    before = np.roll(symbols, 1)
    before[first] = ~symbols[first]
    differs = symbols ^ before
    lowest = np.bitwise_count((differs & (~differs + one)) - one)
    return lowest * np.uint8(2) + ((symbols >> lowest) & one).astype(np.uint8)


def _phrases(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level's phrases, and the text each belongs to."""
    changes = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])]))
    repeats = np.diff(np.append(changes, names.size)).astype(np.uint64)
    names, texts = names[changes], texts[changes]
    names = np.where(repeats > 1, mix(names + repeats, 1), names)
    first = np.concatenate([[True], texts[1:] != texts[:-1]])
    labels = names
    for _ in range(3):
        labels = _labels(labels, first)
    after = np.append(labels[1:], labels[-1])
    starts = np.flatnonzero(first | ((labels > np.roll(labels, 1)) & (labels > after) & ~np.append(first[1:], True)))
    place = np.arange(names.size) - np.repeat(starts, np.diff(np.append(starts, names.size)))
    return mix(np.add.reduceat(mix(names + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 2), starts), 3), texts[starts]


def fingerprints(texts: list[str]) -> list[str]:
    """A fingerprint per text: per level the smallest phrase names in hexadecimal, levels separated by dashes."""
    levels: list[list[str]] = []
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    names = mix(symbols, 0)
    for level in range(1, max(LEVELS) + 1):
        if names.size:
            names, owner = _phrases(names, owner)
        if level in LEVELS:
            distinct = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (names >> np.uint64(32)))
            ends = np.searchsorted(distinct, np.arange(1, len(texts) + 1, dtype=np.uint64) << np.uint64(32))
            data, begins = distinct.astype(">u4"), np.concatenate([[0], ends[:-1]])
            levels.append([data[a : min(a + KEPT, b)].tobytes().hex() for a, b in zip(begins.tolist(), ends.tolist())])
    return ["-".join(each) for each in zip(*levels)]


def likeness(a: str, b: str) -> float:
    """The estimated share of phrases that two texts have in common, 0 to 1, as the mean of the levels."""
    shares = []
    for x, y in zip(a.split("-"), b.split("-")):
        left, right = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (x, y))
        if either := sorted(left | right)[:KEPT]:
            shares.append(len(left & right & set(either)) / len(either))
    return sum(shares) / len(shares) if shares else 1.0


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of a stretch with the one after it; a row marked ``guest`` only follows the last."""

    def compare(held: list[tuple[int, str, str]]) -> pa.RecordBatch:
        edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for _, t, after in held]
        texts = list(dict.fromkeys([*(t for _, t, _ in held), *edited, *(after for _, _, after in held)]))
        marks = dict(zip(texts, fingerprints(texts)))
        own, changed, following = ([marks[t] for t in column] for column in ((t for _, t, _ in held), edited, (after for _, _, after in held)))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([None if d == _FIRST else d for d, _, _ in held], pa.int64()), "n_chars": [len(t) for _, t, _ in held],
            "edited": edited, "fingerprint": own, "edited_fingerprint": changed,
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)], "near_next": [likeness(a, b) for a, b in zip(own, following)]})

    last, held, size = None, [], 0
    for batch in batches:
        for stretch, guest, doc_id, text in zip(*(batch[c].to_pylist() for c in ("stretch", "guest", "doc_id")), each_text(batch["text"])):
            if last and last[0] == stretch:
                held.append((last[1], last[2], text))
                size += len(last[2]) + len(text)
                if size > _RUN_CHARS:
                    yield compare(held)
                    held, size = [], 0
            last = None if guest else (stretch, doc_id, text)
    if held:
        yield compare(held)


def compare_with_edits(docs: DataFrame, stretch_rows: int = 2000) -> DataFrame:
    """Fingerprint each document and an edited copy, whose second half is the start of the next document.

    The next document is the one with the next smaller ``doc_id``; after the smallest
    comes the largest.  Returns ``doc_id``, ``n_chars``, ``edited`` (the copy), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the likeness to the copy and to the next
    document.

    Null texts are empty.  Rows without a ``doc_id`` come last, rows that share one are
    ordered by text.  A single document is its own next one.  An empty table gives an
    empty one."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keys = rows.select("doc_id")
    stretches = max(1, min(100_000, keys.count() // stretch_rows))
    bounds = np.unique(keys.approxQuantile("doc_id", [i / stretches for i in range(1, stretches)], 0.2 / stretches)) if stretches > 1 else np.array([])

    @F.arrow_udf("int")
    def stretch(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    # One row per stretch: its largest key, which follows the last document of the stretch above it.
    heads = sorted(keys.groupBy(stretch("doc_id").alias("stretch")).agg(F.max("doc_id").alias("head")).collect())
    above = [s for s, _ in heads[1:]] + [s for s, _ in heads[:1]]
    follows = docs.sparkSession.createDataFrame([(head, up) for (_, head), up in zip(heads, above)], "head long, above int")
    guests = rows.join(F.broadcast(follows), F.col("doc_id") == F.col("head")).select(F.col("above").alias("stretch"), F.lit(True).alias("guest"), "doc_id", "text")
    dealt = rows.select(stretch("doc_id").alias("stretch"), F.lit(False).alias("guest"), "doc_id", "text").unionByName(guests)
    return dealt.repartition("stretch").sortWithinPartitions("stretch", "guest", F.desc("doc_id"), "text").mapInArrow(
        _compared, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
