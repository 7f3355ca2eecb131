"""Monthly voters per DAO category, from each DAO's current categories."""

import datetime as dt

from ballotlake import schemas
from ballotlake.operators import ecosystem

from .helpers import DAO_A, DAO_B, DAO_C, rows, ts, votes

DAO_D = "44444444-4444-4444-4444-444444444444"
DAO_E = "55555555-5555-5555-5555-555555555555"


def _daos(spark, rows_):
    data = [(d, "dao_updated", ts(t).date(), ts(t), "1", "[]", cats, 0, 0, ts(t)) for d, t, cats in rows_]
    return spark.createDataFrame(data, schemas.DAOS)


def test_votes_count_in_each_current_category(spark):
    daos = _daos(spark, [
        (DAO_A, "2026-01-01 00:00:00", ["defi", "gaming", "defi"]),   # a repeated category counts once
        (DAO_B, "2026-01-01 00:00:00", ["gaming"]),
        (DAO_B, "2026-02-01 00:00:00", ["defi"]),                     # the later event decides
        (DAO_C, "2026-01-01 00:00:00", []),                           # no category
    ])
    v = votes(spark, [
        (DAO_A, "2026-09-01 10:00:00", "p1", "v1", 1),
        (DAO_A, "2026-09-02 10:00:00", "p2", "v1", 1),
        (DAO_B, "2026-09-03 10:00:00", "p3", "v1", 1),   # same voter, other DAO, same category
        (DAO_B, "2026-10-01 00:00:00", "p4", "v2", 1),
        (DAO_C, "2026-09-05 00:00:00", "p5", "v3", 1),
        (DAO_D, "2026-09-05 00:00:00", "p6", "v3", 1),   # absent from the DAO log
        (DAO_E, "2026-09-06 00:00:00", "p7", "v4", 1),
    ])
    got = rows(ecosystem.category_monthly_voters(v, daos), "category", "month_start")
    sep, octo = dt.date(2026, 9, 1), dt.date(2026, 10, 1)
    assert got == [
        (None, sep, 2, 3, 3),
        ("defi", sep, 1, 2, 3),
        ("defi", octo, 1, 1, 1),
        ("gaming", sep, 1, 1, 2),
    ]
    assert rows(ecosystem.dao_categories(daos), "dao_id", "category") == [
        (DAO_A, "defi"), (DAO_A, "gaming"), (DAO_B, "defi"),
    ]
