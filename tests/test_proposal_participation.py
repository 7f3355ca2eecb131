"""Per-proposal turnout against the DAO's voters of the preceding months."""

import calendar
import datetime as dt

from ballotlake.operators import proposals

from .helpers import DAO_A, DAO_B, proposals as proposal_rows, rows, ts, votes


def _epoch(text: str) -> int:
    return calendar.timegm(ts(text).timetuple())


def test_turnout_against_the_three_months_before_voting_starts(spark):
    props = proposal_rows(spark, [
        {"proposal_id": "p1", "start": _epoch("2026-04-10 12:00:00")},
        {"proposal_id": "p2", "start": _epoch("2026-01-05 00:00:00")},
        {"proposal_id": "p3", "start": _epoch("2025-06-01 00:00:00")},
    ])
    v = votes(spark, [
        (DAO_A, "2026-01-20 00:00:00", "x", "v1", 1),   # in the base of February to April
        (DAO_A, "2026-02-20 00:00:00", "x", "v1", 1),   # the same voter again
        (DAO_A, "2026-03-31 23:59:59", "x", "v2", 1),   # in the base of April to June
        (DAO_A, "2025-12-01 00:00:00", "x", "v3", 1),   # in the base of January to March only
        (DAO_B, "2026-03-01 00:00:00", "x", "v4", 1),   # another DAO
        (DAO_A, "2026-04-11 00:00:00", "p1", "v1", 1),
        (DAO_A, "2026-04-12 00:00:00", "p1", "v5", 1),  # a first-time voter
        (DAO_A, "2026-04-12 01:00:00", "p1", "v5", 1),
    ])
    got = rows(proposals.proposal_participation(props, v), "proposal_id")
    assert got == [
        (DAO_A, "p1", dt.date(2026, 4, 1), 2, 2, 1.0),
        (DAO_A, "p2", dt.date(2026, 1, 1), 0, 1, 0.0),
        (DAO_A, "p3", dt.date(2025, 6, 1), 0, 0, None),
    ]
    assert rows(proposals.proposal_participation(props, v, dao_id=DAO_A), "proposal_id") == got
    one_month = rows(proposals.proposal_participation(props, v, months=1), "proposal_id")
    assert [r[4] for r in one_month] == [1, 1, 0]
