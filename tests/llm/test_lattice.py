import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotlake.llm import lattice
from ballotlake.llm.lattice import NEIGHBOURS, cells, near_copies, nearest_points, search_plan

SCHEMA = "vec_id long, embedding array<double>, label string"


def by_hand(rows, threshold=0.93):
    usable = {i: v is not None and label is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v)
              for i, v, label in rows}
    links = {i: set() for i, _, _ in rows}
    for i, v, label in rows:
        for j, w, other in rows:
            if i < j and usable[i] and usable[j] and label == other and len(v) == len(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                    links[i].add(j), links[j].add(i)
    out = {}
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        out[i] = (len(links[i]), min(reached))
    return out


def result(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in df.collect()}


def near(pick, centre, cosine):
    """A vector at the given cosine to a unit vector."""
    side = pick.normal(size=centre.size)
    side -= side @ centre * centre
    return cosine * centre + math.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def unit(pick, size):
    v = pick.normal(size=size)
    return v / np.linalg.norm(v)


def test_nearest_lattice_points():
    places = np.random.default_rng(1).normal(size=(500, 8)) * 3
    found = nearest_points(places)
    assert (((2 * found).astype(int) % 2).std(axis=1) == 0).all() and (found.sum(axis=1) % 2 == 0).all()
    own = ((places - found) ** 2).sum(axis=1)
    assert len(NEIGHBOURS) == 240 and np.allclose((NEIGHBOURS**2).sum(axis=1), 2)
    around = (((places - found)[:, None] - NEIGHBOURS) ** 2).sum(axis=2)
    assert (own <= around.min(axis=1) + 1e-12).all()
    probed = cells(places, 240)
    assert (probed[:, 1] == cells(found + NEIGHBOURS[around.argmin(axis=1)], 0)[:, 0]).all()
    assert (probed[:, 0] == cells(found, 0)[:, 0]).all() and all(np.unique(p).size == 241 for p in probed)


def test_more_vectors_get_finer_cells():
    points = [search_plan(0.93, 0.99, 2**n)[0] for n in (6, 14, 24, 34)]
    assert points == sorted(points) and points[-1] > points[0]


@pytest.mark.parametrize("block", [2048, 7])
def test_planted_copies(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK_VECTORS", block)
    pick, rows = np.random.default_rng(3), []
    for size in (1, 2, 3, 40):
        for centre in [unit(pick, 64) for _ in range(6)]:
            rows += [near(pick, centre, 0.975) * pick.uniform(0.1, 9) for _ in range(size)]
    rows += [rows[0]] * 5 + [-rows[0], rows[0] * 2]
    pair = unit(pick, 64)
    rows += [pair, near(pick, pair, 0.931), near(pick, pair, 0.929)]
    rows = [(i, v.tolist(), "ab"[i % 7 == 0]) for i, v in enumerate(rows)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert result(near_copies(df, recall=0.9999)) == by_hand(rows)


def test_recall_at_the_threshold(spark):
    pick, rows = np.random.default_rng(9), []
    for i in range(1500):
        centre = unit(pick, 32)
        rows += [(2 * i, centre.tolist(), "a"), (2 * i + 1, near(pick, centre, 0.9301).tolist(), "a")]
    found = near_copies(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").count()
    assert found >= 0.99 * len(rows)


def test_odd_vectors(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, v, "a"), (2, v, "a"), (3, v, None), (4, v, None), (5, None, "a"), (6, [0.0] * 3, "a"), (7, [0.0] * 3, "a"), (8, [1.0, None, 3.0], "a"),
            (9, [math.nan] * 3, "a"), (10, [math.inf] * 3, "a"), (11, [], "a"), (12, [], "a"), (13, [1.0, 2.0], "a"), (14, v, "b"), (15, [1e300, 2e300, 3e300], "a"),
            (16, [1e-300, 2e-300, 3.01e-300], "a"), (17, [-0.0, 1.0, 0.0], "c"), (18, [0.0, 1.0, 0.0], "c")]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"key": F.lit(1), "group": F.lit("x"), "kind": F.lit(None)})
    got = result(near_copies(df))
    expected = by_hand([r for r in rows if r[0] not in (15, 16)])  # whose squares don't fit a double
    assert {i: got[i] for i in expected if i not in (1, 2)} == {i: expected[i] for i in expected if i not in (1, 2)}
    assert [got[i] for i in (1, 2, 15, 16)] == [(3, 1)] * 4
    extra = spark.createDataFrame([(1, v, "a"), (1, v, "a"), (None, v, "a")], SCHEMA)
    assert [tuple(r) for r in near_copies(extra).collect()] == [(1, 1, 1)] * 2
    assert near_copies(df.limit(0)).isEmpty()
