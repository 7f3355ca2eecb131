"""Cohorts of first-time voters per DAO and how many vote again in later months."""

import datetime as dt

from ballotlake.operators import voters

from .helpers import DAO_A, DAO_B, rows, votes


def test_cohorts_by_first_month_in_each_dao(spark):
    v = votes(spark, [
        (DAO_A, "2026-01-05 00:00:00", "p1", "v1", 1),
        (DAO_A, "2026-01-06 00:00:00", "p2", "v1", 1),   # second vote in the same month
        (DAO_A, "2026-02-01 00:00:00", "p3", "v1", 1),
        (DAO_A, "2026-04-30 23:59:59", "p4", "v1", 1),   # a gap month, then back
        (DAO_A, "2026-02-10 00:00:00", "p3", "v2", 1),
        (DAO_A, "2026-03-10 00:00:00", "p5", "v2", 1),
        (DAO_A, "2025-12-31 23:00:00", "p0", "v3", 1),   # across the year boundary
        (DAO_A, "2026-01-01 01:00:00", "p1", "v3", 1),
        (DAO_B, "2026-03-01 00:00:00", "q1", "v1", 1),   # a voter's cohort is per DAO
    ])
    d = dt.date
    assert rows(voters.voter_cohorts(v), "dao_id", "cohort_month", "months_since") == [
        (DAO_A, d(2025, 12, 1), 0, 1),
        (DAO_A, d(2025, 12, 1), 1, 1),
        (DAO_A, d(2026, 1, 1), 0, 1),
        (DAO_A, d(2026, 1, 1), 1, 1),
        (DAO_A, d(2026, 1, 1), 3, 1),
        (DAO_A, d(2026, 2, 1), 0, 1),
        (DAO_A, d(2026, 2, 1), 1, 1),
        (DAO_B, d(2026, 3, 1), 0, 1),
    ]
    assert rows(voters.voter_cohorts(v, dao_id=DAO_B)) == [(DAO_B, d(2026, 3, 1), 0, 1)]
