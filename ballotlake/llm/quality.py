"""A quality score for texts, from how well labelled texts help to compress them.

A good text shrinks more with a Zstandard dictionary of good texts, a bad one with a
dictionary of bad texts.  The difference of the two sizes, per byte of text, is turned
into a probability by a logistic curve fitted to labelled texts that are in neither
dictionary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.slices import slices
from ballotlake.session import materialize

#: Labelled texts of each class that are learned from, and the longest of them in bytes.
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 20_000
#: Size of each dictionary.
DICTIONARY_BYTES = 100_000
#: Length of the passages that a dictionary is made of, at most.
_PASSAGE = 1_000


def _dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """The passages of the texts that have most in common with the rest of them, or all texts if they fit."""
    if sum(map(len, texts)) + len(texts) <= size:
        return b"\n".join(texts)
    pieces = [t[i : i + _PASSAGE] for t in texts for i in range(0, len(t), _PASSAGE)]
    try:
        return zstandard.train_dictionary(size, pieces, k=min(_PASSAGE, size // 8), d=8).as_bytes()
    except zstandard.ZstdError:  # Too few or too uniform: an equal share of each piece.
        share = -(-size // len(pieces))
        return b"".join(p[:share] for p in pieces)[:size]


class _Sizes:
    """Compressed sizes with the dictionary of good texts, of bad texts and without one."""

    def __init__(self, good: bytes, bad: bytes):
        def compressor(data: bytes) -> zstandard.ZstdCompressor:
            if len(data) < 8:
                return zstandard.ZstdCompressor(level=3)
            held = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=3)
            return zstandard.ZstdCompressor(dict_data=held)

        self._compressors = [compressor(d) for d in (good, bad, b"")]

    def features(self, texts: list[bytes]) -> np.ndarray:
        sizes = np.array([[len(c.compress(t)) for c in self._compressors] for t in texts], dtype=float).reshape(-1, 3)
        length = np.array([len(t) for t in texts], dtype=float) + 20
        difference, own = (sizes[:, 1] - sizes[:, 0]) / length, sizes[:, 2] / length
        return np.column_stack([np.ones(len(texts)), difference * 10, difference * np.log(length), own, np.log(length) / 10])


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is good.  A null text scores as an empty one."""
        model = self

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            sizes = _Sizes(model.good, model.bad)
            features = [sizes.features([(t or "").encode() for t in texts.slice(*run).to_pylist()]) for run in slices(texts)]
            values = np.concatenate([np.zeros(0), *(f @ np.array(model.weights) for f in features)])
            return pa.array(1 / (1 + np.exp(-np.clip(values, -30, 30))))

        return scores(text)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, dictionary_bytes: int = DICTIONARY_BYTES) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``sample_rows`` distinct texts of each class are used, those with the smallest hashes,
    of at most 20,000 bytes each.  Half of them make the dictionaries, of ``dictionary_bytes`` each,
    which are chosen from the whole texts; the others fit the curve.  Rows with a null are left out.  Without any rows of
    one class every text scores near the class that there is; without rows, 0.5.

    Labels are joined to hashes; only the texts chosen leave the documents."""
    short = docs.where("text IS NOT NULL").where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", "text", F.xxhash64("text").alias("hash"))
    known = materialize(
        short.select("doc_id", "hash").join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
        .groupBy("quality", "hash").agg(F.min("doc_id").alias("doc_id")))
    bad, good = (known.where(F.col("quality") == q).orderBy("hash").limit(sample_rows) for q in (0, 1))
    # At most twice ``sample_rows`` rows are broadcast.
    rows = short.join(F.broadcast(bad.unionByName(good)), ["doc_id", "hash"]).select("quality", "text").distinct().collect()
    chosen = {q: [r for r in rows if r["quality"] == q] for q in (0, 1)}
    samples = {q: sorted((r["text"].encode() for r in rows), key=xxhash.xxh3_64_digest) for q, rows in chosen.items()}
    good, bad = (_dictionary(samples[q][::2], dictionary_bytes) for q in (1, 0))
    sizes = _Sizes(good, bad)
    rest = {q: samples[q][1::2] or samples[q] for q in (0, 1)}
    x = sizes.features(rest[0] + rest[1])
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    return QualityModel(good, bad, tuple(_fit_logistic(x, y)))
