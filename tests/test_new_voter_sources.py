"""Where a DAO's new voters come from: first-time voters or voters of other DAOs."""

import datetime as dt

from ballotlake.operators import voters

from .helpers import DAO_A, DAO_B, rows, votes


def test_new_voters_already_active_elsewhere(spark):
    v = votes(spark, [
        (DAO_A, "2026-01-10 00:00:00", "p1", "v1", 1),   # v1 starts in A
        (DAO_B, "2026-02-10 00:00:00", "q1", "v1", 1),   # and later joins B: from another DAO
        (DAO_B, "2026-02-11 00:00:00", "q2", "v1", 1),
        (DAO_B, "2026-02-01 00:00:00", "q1", "v2", 1),   # v2 starts in B
        (DAO_A, "2026-02-01 00:00:00", "p2", "v2", 1),   # the same instant in A: not from elsewhere
        (DAO_A, "2026-02-20 00:00:00", "p3", "v3", 1),
        (DAO_A, "2026-01-10 00:00:00", "p1", "v1", 1),   # redelivered copy
    ])
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert rows(voters.new_voter_sources(v), "dao_id", "month_start") == [
        (DAO_A, jan, 1, 0),
        (DAO_A, feb, 2, 0),
        (DAO_B, feb, 2, 1),
    ]
