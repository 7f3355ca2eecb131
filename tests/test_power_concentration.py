"""Share of each DAO's voting power held by its strongest voters."""

import pytest

from ballotlake.operators import voters

from .helpers import DAO_A, DAO_B, DAO_C, rows, votes


def test_top_voters_share_of_power(spark):
    v = votes(spark, [
        (DAO_A, "2026-09-01 00:00:00", "p1", "v1", 10),
        (DAO_A, "2026-09-02 00:00:00", "p2", "v1", 20),   # mean 15
        (DAO_A, "2026-09-01 00:00:00", "p1", "v2", 5),
        (DAO_A, "2026-09-01 00:00:00", "p1", "v3", 5),    # ties v2: either way the top sum is the same
        (DAO_A, "2026-09-01 00:00:00", "p1", "v4", 0),
        (DAO_B, "2026-09-01 00:00:00", "q1", "v1", 0),    # no power at all
    ])
    got = rows(voters.power_concentration(v, top=2), "dao_id")
    assert got[0][:5] == (DAO_A, 4, 25.0, 20.0, 15.0)
    assert got[0][5:] == (pytest.approx(0.8), pytest.approx(0.6))
    assert got[1] == (DAO_B, 1, 0.0, 0.0, 0.0, None, None)
    assert rows(voters.power_concentration(v, dao_id=DAO_C)) == [(DAO_C, 0, 0.0, 0.0, 0.0, None, None)]
