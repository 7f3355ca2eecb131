"""Monthly use of each voting client across all DAOs."""

import datetime as dt

from ballotlake import schemas
from ballotlake.operators import ecosystem

from .helpers import DAO_A, DAO_B, rows, ts


def _votes(spark, rows_):
    data = [(d, ts(t).date(), ts(t), p, v, app, "1", 1.0, [1.0], "final") for d, t, p, v, app in rows_]
    return spark.createDataFrame(data, schemas.VOTES)


def test_votes_voters_daos_and_share_per_client(spark):
    v = _votes(spark, [
        (DAO_A, "2026-09-01 00:00:00", "p1", "v1", "webapp"),
        (DAO_A, "2026-09-02 00:00:00", "p2", "v1", "webapp"),
        (DAO_B, "2026-09-03 00:00:00", "p3", "v2", "webapp"),
        (DAO_B, "2026-09-03 00:00:00", "p3", "v3", ""),        # client not named
        (DAO_A, "2026-10-01 00:00:00", "p4", "v1", "mobile"),
    ])
    sep, octo = dt.date(2026, 9, 1), dt.date(2026, 10, 1)
    assert rows(ecosystem.app_monthly_usage(v), "month_start", "app") == [
        (sep, "", 1, 1, 1, 0.25),
        (sep, "webapp", 3, 2, 2, 0.75),
        (octo, "mobile", 1, 1, 1, 1.0),
    ]
