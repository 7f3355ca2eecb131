"""Near copies among embeddings, found by hashing to points of the E8 lattice.

In each table a random projection takes a vector to eight dimensions, or a few times eight, where the nearest
lattice points name its cell.  A vector is compared with those of its cell and of the nearest
neighbouring cells.  The tables together find a pair at the threshold with the wanted probability, which the
cell's width and the number of tables are chosen for.

Cells hold vectors in one byte a dimension, and a pair is taken up if it may reach the threshold within
the rounding.  Such pairs join vectors to groups; inside a group all exact cosines are computed, so that
links are counted in full.  Only a count and one link for each vector leave a comparison, so a large group of copies
makes no table of pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.blocks import blocks, dealt
from ballotlake.llm.near_duplicates import connected
from ballotlake.llm.perfect_hash import mix
from ballotlake.session import materialize

THRESHOLD = 0.93
RECALL = 0.999
#: Neighbouring cells that each vector looks into, besides its own.
PROBES = 3
#: Vectors of a group that meet in one block.
BLOCK_VECTORS = 2048
#: The shortest vectors of the lattice: from each point to its neighbours.
NEIGHBOURS = np.array(
    [[s * (k == i) + t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    + [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0])


def nearest_points(places: np.ndarray) -> np.ndarray:
    """The point of E8 nearest to each row: whole numbers with an even sum, or such a point moved by a half everywhere."""

    def even(rows: np.ndarray) -> np.ndarray:
        near = np.rint(rows)
        off = rows - near
        worst = (np.arange(len(rows)), np.abs(off).argmax(axis=1))
        near[worst] += np.where(near.sum(axis=1) % 2 != 0, np.where(off[worst] < 0, -1, 1), 0)
        return near

    whole, half = even(places), even(places - 0.5) + 0.5
    closer = ((places - whole) ** 2).sum(axis=1) <= ((places - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(places: np.ndarray, probes: int) -> np.ndarray:
    """Hashes of each row's own cell and of the ``probes`` cells nearest to it, in which one of its lattice points is a neighbour of its own."""
    points = places.shape[1] // 8
    own, gains = np.zeros((len(places), points), np.uint64), []
    stepped = np.zeros((len(places), points, len(NEIGHBOURS)), np.uint64)
    for k in range(points):
        part = places[:, 8 * k : 8 * k + 8]
        near = nearest_points(part)
        doubled = (2 * near).astype(np.int64)
        weights = mix(np.arange(8 * k, 8 * k + 8, dtype=np.uint64), 5) | np.uint64(1)
        own[:, k] = (doubled.view(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
        stepped[:, k] = own[:, k, None] + ((2 * NEIGHBOURS).astype(np.int64).view(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
        gains.append((part - near) @ NEIGHBOURS.T)
    home = own.sum(axis=1, dtype=np.uint64)
    gains = np.concatenate(gains, axis=1)
    best = np.argpartition(-gains, range(probes), axis=1)[:, :probes] if probes else np.empty((len(places), 0), np.int64)
    others = (home[:, None, None] - own[:, :, None] + stepped).reshape(len(places), -1)
    return mix(np.column_stack([home, np.take_along_axis(others, best, axis=1)]), 11)


@lru_cache
def search_plan(threshold: float, recall: float, vectors: int) -> tuple[int, float, int]:
    """(lattice points in a cell's name, width, tables): the cheapest search with the wanted recall at the threshold.

    ``vectors`` may match each other.  The more there are, the more narrower cells are worth the tables they
    need.  How often a pair meets is measured on a few thousand random ones."""
    options = []
    for points, width in product((1, 2, 3), (1.4, 1.8, 2.2, 2.6)):
        draw = np.random.default_rng(8)
        one, shift = draw.normal(size=(4000, 8 * points)), draw.uniform(0, 2, 8 * points)
        two = threshold * one + math.sqrt(1 - threshold**2) * draw.normal(size=one.shape)
        near = (cells(one / width + shift, 0) == cells(two / width + shift, PROBES)).any(axis=1).mean()
        tables = math.ceil(math.log(1 - recall) / math.log1p(-min(near, 1 - 1e-9))) if near else math.inf
        filled = np.unique(cells(one[:, :8] / width + shift[:8], 0), return_counts=True)[1] / len(one)
        options.append((tables * (1 + PROBES) * (200 + (filled**2).sum() ** points * vectors), points, width, tables))
    return min(options)[1:]


def _read(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector at length one, with a key that equal ones of a ``kind`` share; both null where there is no vector."""
    for batch in batches:
        keys, units = [], []
        for kind, vector in zip(batch["kind"].to_pylist(), batch["embedding"]):
            if not vector.is_valid:
                keys.append(None), units.append(None)
                continue
            row = vector.values.to_numpy()
            row = row / np.abs(row).max()
            units.append((row / np.linalg.norm(row) + 0.0).tobytes())
            keys.append(xxhash.xxh3_128_digest(units[-1], kind % 2**64))
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["kind"], pa.array(keys, pa.binary()), pa.array(units, pa.binary())], ["vec_id", "kind", "key", "unit"])


def _in_cells(points: int, width: float, tables: int):
    """Per vector and table its own cell and those it looks into, with the vector in one byte a dimension and their scale."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(u) for u in batch["unit"].to_pylist()], np.int64)
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                rows = _read(part["unit"], np.float64)
                scale = np.abs(rows).max(axis=1, keepdims=True) / 127
                codes = np.concatenate([scale.astype(np.float32).view(np.int8), np.rint(rows / scale).astype(np.int8)], axis=1)
                codes = pa.array([c.tobytes() for c in codes], pa.binary())
                kinds = mix(part["kind"].to_numpy().view(np.uint64), 1)
                for table in range(tables):
                    draw = np.random.default_rng([table, rows.shape[1]])
                    places = rows @ draw.normal(size=(rows.shape[1], 8 * points)) / width + draw.uniform(0, 2, 8 * points)
                    for at, cell in enumerate(cells(places, PROBES).T):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array((mix(cell, table) + kinds).view(np.int64)), part["vec_id"], pa.array(np.full(len(rows), at == 0)), codes], ["group", "vec_id", "home", "code"])

    return hashed


def _first_linked(one: np.ndarray, two: np.ndarray, size: int) -> np.ndarray:
    """Per row the first of those that the pairs (``one``, ``two``) join it with, directly or through others."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[one], label[two])
        new = label.copy()
        for ends in (one, two):
            np.minimum.at(new, label[ends], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _joined(threshold: float):
    """Links that join all vectors of a cell that may reach the threshold, at most one for each vector."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            home = block["home"].to_numpy()
            codes = block["code"].to_pylist()
            if len(codes) < 2 or not home.any() or len({len(c) for c in codes}) > 1:
                continue
            codes = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
            scale = codes[:, :4].copy().view(np.float32)
            rows = codes[:, 4:] * scale
            error = scale[:, 0] * (math.sqrt(rows.shape[1]) / 2 * 1.02) + 1e-5  # no rounded vector is farther off
            part, (first, second) = block["part"].to_numpy(), (block[c][0].as_py() for c in ("first", "second"))
            found = []
            for own, other in {(first, second), (second, first)}:
                i, j = np.flatnonzero(home & (part == own)), np.flatnonzero(part == other)
                a, b = np.nonzero(rows[i] @ rows[j].T >= threshold - error[i][:, None] - error[j])
                found.append((i[a], j[b]))
            label = _first_linked(*map(np.concatenate, zip(*found)), len(rows))
            linked = np.flatnonzero(label != np.arange(len(rows)))
            ids = block["vec_id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])

    return compare


def _counted(threshold: float):
    """Per vector of a group with links in a block: how many vectors they lead to, and one joined with it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            part, (first, second) = block["part"].to_numpy(), (block[c][0].as_py() for c in ("first", "second"))
            i, j = np.flatnonzero(part == first), np.flatnonzero(part == second)
            if not (i.size and j.size):
                continue
            ids, copies, kinds, rows = (*(block[c].to_numpy() for c in ("vec_id", "copies", "kind")), _read(block["unit"], np.float64))
            linked = (rows[i] @ rows[j].T >= threshold) & (kinds[i][:, None] == kinds[j])
            if first == second:
                np.fill_diagonal(linked, False)
            count = np.zeros(len(rows), np.int64)
            count[i] = linked @ copies[j]
            if first != second:
                count[j] = linked.T @ copies[i]
            a, b = np.nonzero(linked)
            label = _first_linked(i[a], j[b], len(rows))
            at = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [block["key"].combine_chunks().take(pa.array(at)), pa.array(count[at]), pa.array(ids[at]), pa.array(ids[label[at]])], ["key", "n", "a", "b"])

    return compare


def near_copies(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``) its links to others of its label.

    Returns ``vec_id``, ``n_links``: the other vectors with a cosine of ``threshold`` or more, and ``component_id``: the
    smallest ``vec_id`` that links lead to, itself included.  Two vectors exactly at the threshold are found with the
    probability ``recall``, nearer ones and those in larger groups more surely; no link is below it.

    Vectors that are null, empty or zero, hold nulls or numbers that aren't finite, or have no label link with nothing,
    and those of different lengths don't link.  Rows without a ``vec_id`` are left out; rows that
    share one are each compared and return one row each.  An empty table gives an empty one."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    given = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.xxhash64("label", F.size("embedding")).alias("kind"),
        F.when(whole & F.col("label").isNotNull(), F.col("embedding")).cast("array<double>").alias("embedding"))
    units = given.mapInArrow(_units, "vec_id long, kind long, key binary, unit binary")
    distinct = materialize(units.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("unit").alias("unit")))

    most = distinct.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    plan = search_plan(threshold, recall, 2 ** most.bit_length())
    placed = distinct.mapInArrow(_in_cells(*plan), "group long, vec_id long, home boolean, code binary")
    joined = materialize(dealt(placed, "vec_id", BLOCK_VECTORS).mapInArrow(_joined(threshold), "a long, b long").distinct())
    groups = connected(joined).select(F.col("member").alias("vec_id"), F.col("class_id").alias("group"))

    counted = materialize(dealt(distinct.join(groups, "vec_id"), "key", BLOCK_VECTORS).mapInArrow(_counted(threshold), "key binary, n long, a long, b long"))
    components = connected(counted.select("a", "b"))
    links = counted.groupBy("key").agg(F.sum("n").alias("n"))
    known = distinct.select("key", F.col("vec_id").alias("first_id"), "copies").join(links, "key", "left").join(
        components, F.col("first_id") == F.col("member"), "left")
    return units.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("class_id", "first_id", "vec_id").alias("component_id"))
