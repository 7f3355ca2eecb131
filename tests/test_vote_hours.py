"""Votes and voters per DAO by UTC weekday and hour."""

from ballotlake.operators import voters

from .helpers import DAO_A, DAO_B, rows, votes


def test_weekday_and_hour_buckets(spark):
    v = votes(spark, [
        (DAO_A, "2026-09-07 09:15:00", "p1", "v1", 1),   # a Monday
        (DAO_A, "2026-09-07 09:59:59", "p2", "v1", 1),
        (DAO_A, "2026-09-14 09:00:00", "p3", "v2", 1),   # the next Monday, same hour
        (DAO_A, "2026-09-13 23:30:00", "p3", "v2", 1),   # a Sunday
        (DAO_B, "2026-09-07 10:00:00", "q1", "v1", 1),
    ])
    assert rows(voters.vote_hours(v), "dao_id", "weekday", "hour") == [
        (DAO_A, 0, 9, 3, 2),
        (DAO_A, 6, 23, 1, 1),
        (DAO_B, 0, 10, 1, 1),
    ]
