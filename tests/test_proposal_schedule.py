"""Lead time, voting length and first-vote delay of each DAO's proposals."""

import calendar

import pytest

from ballotlake.operators import proposals

from .helpers import DAO_A, DAO_B, DAO_C, proposals as proposal_rows, rows, ts, votes


def _epoch(text: str) -> int:
    return calendar.timegm(ts(text).timetuple())


def test_schedule_means_per_dao(spark):
    props = proposal_rows(spark, [
        {"proposal_id": "p1", "created_at": "2026-09-01 00:00:00",
         "start": _epoch("2026-09-01 06:00:00"), "end": _epoch("2026-09-04 06:00:00")},
        {"proposal_id": "p2", "created_at": "2026-09-02 00:00:00.500000",
         "start": _epoch("2026-09-02 12:00:00"), "end": _epoch("2026-09-03 12:00:00")},
    ])
    v = votes(spark, [
        (DAO_A, "2026-09-01 07:30:00", "p1", "v1", 1),
        (DAO_A, "2026-09-01 09:00:00", "p1", "v2", 1),
        (DAO_B, "2026-09-01 09:00:00", "q1", "v2", 1),   # a DAO without proposals in the log
    ])
    got = rows(proposals.proposal_schedule(props, v))
    assert len(got) == 1
    dao, n, lead, length, first = got[0]
    assert (dao, n) == (DAO_A, 2)
    assert lead == pytest.approx((6 + (12 - 0.5 / 3600)) / 2, rel=1e-12)
    assert length == pytest.approx(48.0)
    assert first == pytest.approx(1.5)
    assert rows(proposals.proposal_schedule(props, v, dao_id=DAO_C)) == [(DAO_C, 0, None, None, None)]
