"""Redelivered copies, repeated votes and changed choices in the vote log."""

from ballotlake import schemas
from ballotlake.operators import voters

from .helpers import DAO_A, DAO_B, DAO_C, rows, ts


def _votes(spark, rows_):
    data = [(d, ts(t).date(), ts(t), p, v, "app", choice, float(vp), [float(vp)], "final")
            for d, t, p, v, choice, vp in rows_]
    return spark.createDataFrame(data, schemas.VOTES)


def test_copies_revotes_and_changes_per_dao(spark):
    v = _votes(spark, [
        (DAO_A, "2026-09-01 10:00:00", "p1", "v1", "1", 5),
        (DAO_A, "2026-09-01 10:00:00", "p1", "v1", "1", 5),      # redelivered copy
        (DAO_A, "2026-09-01 10:00:00", "p1", "v1", "1", 5),      # and another
        (DAO_A, "2026-09-02 10:00:00", "p1", "v1", "2", 5),      # changed choice later
        (DAO_A, "2026-09-01 11:00:00", "p1", "v2", "1", 1),
        (DAO_A, "2026-09-03 11:00:00", "p1", "v2", "1", 1),      # same choice again, later
        (DAO_A, "2026-09-01 12:00:00", "p2", "v2", "[1,2]", 1),
        (DAO_A, "2026-09-01 12:00:00", "p2", "v2", "[1,2]", 2),  # same instant, other power: not a copy
        (DAO_B, "2026-09-01 12:00:00", "p3", "v1", "1", 1),
    ])
    assert rows(voters.vote_revisions(v), "dao_id") == [
        (DAO_A, 8, 2, 3, 2, 1),
        (DAO_B, 1, 0, 1, 0, 0),
    ]
    assert rows(voters.vote_revisions(v, dao_id=DAO_C)) == [(DAO_C, 0, 0, 0, 0, 0)]
