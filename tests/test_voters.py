import datetime as dt
import random
import re

import pytest

from ballotlake.functions.series import fill_gaps
from ballotlake.operators import voters

from .helpers import DAO_A, DAO_B, DAO_C, rows, votes

AS_OF = "2026-09-20 12:00:00"


def test_daily_active_voters_boundary_and_first_votes(spark):
    v = votes(spark, [
        (DAO_A, "2026-08-20 10:00:00", "p1", "a", 1),   # day S: never counted
        (DAO_A, "2026-08-21 10:00:00", "p1", "a", 1),   # a is not new: first vote on S
        (DAO_A, "2026-08-21 11:00:00", "p1", "b", 1),   # b is new
        (DAO_A, "2026-08-21 11:00:00", "p1", "b", 1),   # repeated row
        (DAO_A, "2026-01-01 00:00:00", "p0", "c", 1),   # old first vote of c
        (DAO_A, "2026-09-25 00:00:00", "p2", "c", 1),   # after T: kept, c not new
    ])
    out = {r[1]: (r[2], r[3]) for r in voters.daily_active_voters(v, AS_OF).collect()}
    assert out[dt.date(2026, 8, 20)] == (0, 0)
    assert out[dt.date(2026, 8, 21)] == (2, 1)
    assert out[dt.date(2026, 9, 20)] == (0, 0)
    assert out[dt.date(2026, 9, 25)] == (1, 0)
    assert len(out) == 32 + 1


def test_monthly_active_voters_whole_span_fills_inner_gaps(spark):
    v = votes(spark, [
        (DAO_A, "2026-01-15 00:00:00", "p1", "a", 1),
        (DAO_A, "2026-03-02 00:00:00", "p2", "a", 1),
        (DAO_A, "2026-03-03 00:00:00", "p2", "B", 1),
        (DAO_A, "2026-03-03 00:00:00", "p2", "b", 1),   # case matters: a third voter
    ])
    got = rows(voters.monthly_active_voters(v), "period_started")
    assert got == [
        (DAO_A, dt.date(2026, 1, 1), 1, 1),
        (DAO_A, dt.date(2026, 2, 1), 0, 0),
        (DAO_A, dt.date(2026, 3, 1), 3, 2),
    ]


def test_voter_buckets_start_at_lowest_occupied_band(spark):
    data = [(DAO_A, "2026-01-01 00:00:00", f"p{i}", "a", 1) for i in range(3)]
    data += [(DAO_A, "2026-01-01 00:00:00", f"p{i}", "b", 1) for i in range(13)]
    got = rows(voters.voter_buckets(votes(spark, data)), "bucket")
    assert got == [(DAO_A, 3, "3-4", 1), (DAO_A, 4, "5-7", 0), (DAO_A, 5, "8-12", 0), (DAO_A, 6, "13+", 1)]


def test_cumulative_thresholds_are_true_counts_even_across_empty_bands(spark):
    # one voter with 1 proposal, one with 12: nobody between 2 and 9
    data = [(DAO_A, "2026-01-01 00:00:00", "p0", "a", 1)]
    data += [(DAO_A, "2026-01-01 00:00:00", f"p{i}", "b", 1) for i in range(12)]
    got = rows(voters.voter_buckets_cumulative(votes(spark, data)), "threshold")
    assert got == [(DAO_A, 1, "1", 2), (DAO_A, 2, "2", 1), (DAO_A, 5, "5", 1), (DAO_A, 10, "10+", 1)]
    with pytest.raises(ValueError):
        voters.voter_buckets_cumulative(votes(spark, data), [5, 2])


def test_exclusive_voters(spark):
    v = votes(spark, [
        (DAO_A, "2026-01-01 00:00:00", "p1", "a", 1),
        (DAO_A, "2026-01-01 00:00:00", "p1", "b", 1),
        (DAO_B, "2026-01-01 00:00:00", "q1", "b", 1),
        (DAO_C, "2026-01-01 00:00:00", "r1", "c", 1),
    ])
    assert rows(voters.exclusive_voters(v), "dao_id") == [(DAO_A, 1, 2), (DAO_B, 0, 1), (DAO_C, 1, 1)]


def test_mutual_daos_ranks_by_shared_then_id(spark):
    data = []
    for voter in "abc":
        data.append((DAO_A, "2026-01-01 00:00:00", "p", voter, 1))
    for voter in "ab":
        data.append((DAO_B, "2026-01-01 00:00:00", "q", voter, 1))
    data.append((DAO_C, "2026-01-01 00:00:00", "r", "c", 1))
    got = rows(voters.mutual_daos(votes(spark, data), limit=5), "dao_id", "rank")
    assert got[:2] == [(DAO_A, 1, DAO_B, 2, pytest.approx(200 / 3)), (DAO_A, 2, DAO_C, 1, pytest.approx(100 / 3))]
    assert (DAO_C, 1, DAO_A, 1, 100.0) in got


def test_mutual_daos_hot_voters_spread_counts_exactly(spark, monkeypatch):
    monkeypatch.setattr(voters, "DAOS_PER_TASK", 1)
    data = [(d, "2026-01-01 00:00:00", "p", v, 1) for d in (DAO_A, DAO_B, DAO_C) for v in "xyz"]
    got = rows(voters.mutual_daos(votes(spark, data), limit=5), "dao_id", "rank")
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [
        (DAO_A, 1, DAO_B, 3), (DAO_A, 2, DAO_C, 3), (DAO_B, 1, DAO_A, 3), (DAO_B, 2, DAO_C, 3), (DAO_C, 1, DAO_A, 3), (DAO_C, 2, DAO_B, 3)
    ]


def test_pairs_of_daos_are_counted_in_many_blocks_and_never_shuffled(spark, monkeypatch):
    monkeypatch.setattr(voters, "PAIRS_PER_TASK", 7)
    pick = random.Random(5)
    cast = {f"v{i}": set(pick.sample(range(20), pick.choice([1, 2, 3, 18]))) for i in range(40)}
    result = voters.mutual_daos(votes(spark, [(f"dao-{d:02}", "2026-01-01 00:00:00", "p", v, 1) for v, daos in cast.items() for d in daos]), limit=3)
    assert not re.search(r"hashpartitioning\(dao\w*#\d+, other", result._jdf.queryExecution().executedPlan().toString())
    expected = []
    for d in range(20):
        shared = {o: sum({d, o} <= daos for daos in cast.values()) for o in range(20) if o != d}
        best = sorted((o for o in shared if shared[o]), key=lambda o: (-shared[o], o))[:3]
        expected += [(f"dao-{d:02}", rank, f"dao-{o:02}", shared[o]) for rank, o in enumerate(best, 1)]
    assert [r[:4] for r in rows(result, "dao_id", "rank")] == expected


def test_top_voters_order_and_repeated_rows_count_in_mean(spark):
    v = votes(spark, [
        (DAO_A, "2026-01-01 00:00:00", "p1", "a", 10),
        (DAO_A, "2026-01-01 00:00:00", "p1", "a", 10),
        (DAO_A, "2026-01-02 00:00:00", "p2", "a", 4),   # mean 8 over three rows
        (DAO_A, "2026-01-01 00:00:00", "p1", "b", 8),   # same mean, fewer proposals
        (DAO_A, "2026-01-03 00:00:00", "p1", "c", 8),   # same mean and count, later vote
    ])
    got = rows(voters.top_voters(v, limit=2), "rank")
    assert got == [(DAO_A, 1, "a", 8.0, 2), (DAO_A, 2, "c", 8.0, 1)]
    page = rows(voters.top_voters(v, offset=2, limit=2), "rank")
    assert page == [(DAO_A, 1, "b", 8.0, 1)]
    totals = rows(voters.voting_power_totals(v))
    assert totals == [(DAO_A, 24.0, 3)]


def test_fill_gaps_keeps_rows_outside_bounds(spark):
    df = spark.createDataFrame([("k", dt.date(2026, 1, 1), 5), ("k", dt.date(2026, 1, 10), 7)],
                               "key string, day date, n bigint")
    got = rows(fill_gaps(df, ["key"], "day", "day", dt.date(2026, 1, 2), dt.date(2026, 1, 4)), "day")
    assert got == [("k", dt.date(2026, 1, 1), 5), ("k", dt.date(2026, 1, 2), 0), ("k", dt.date(2026, 1, 3), 0),
                   ("k", dt.date(2026, 1, 4), 0), ("k", dt.date(2026, 1, 10), 7)]
    ints = spark.createDataFrame([("k", 1, 1.5), ("k", 4, 2.0)], "key string, i int, x double")
    assert [r[1] for r in fill_gaps(ints, ["key"], "i", "int").orderBy("i").collect()] == [1, 2, 3, 4]


def test_retention_counts_only_the_next_calendar_month(spark):
    v = votes(spark, [
        (DAO_A, "2026-01-15 00:00:00", "p1", "a", 1),
        (DAO_A, "2026-02-01 00:00:00", "p2", "a", 1),   # a retained in January
        (DAO_A, "2026-01-20 00:00:00", "p1", "b", 1),
        (DAO_A, "2026-03-05 00:00:00", "p3", "b", 1),   # b skips February: not retained
    ])
    got = rows(voters.dao_voter_retention(v), "period_started")
    assert got == [
        (DAO_A, dt.date(2026, 1, 1), 2, 1),
        (DAO_A, dt.date(2026, 2, 1), 1, 0),
        (DAO_A, dt.date(2026, 3, 1), 1, 0),
    ]


def test_rollup_inputs_give_the_same_series(spark, data_dir):
    import os

    from ballotlake.operators import ecosystem, rollups
    from ballotlake.sources.tables import read_table

    v = read_table(spark, os.path.join(data_dir, "sf0.01"), "votes_raw")
    dm, ds = rollups.dao_month_voters(v), rollups.dao_voter_start(v)
    as_of = "2026-09-20 12:00:00"
    pairs = [
        (voters.daily_active_voters(v, as_of), voters.daily_active_voters(v, as_of, dao_start=ds)),
        (voters.monthly_active_voters(v), voters.monthly_active_voters(v, dao_month=dm, dao_start=ds)),
        (voters.monthly_active_voters(v, 6, as_of), voters.monthly_active_voters(v, 6, as_of, dao_month=dm, dao_start=ds)),
        (ecosystem.ecosystem_monthly_voters(v),
         ecosystem.ecosystem_monthly_voters(v, dao_month=dm, voter_first=rollups.voter_start(ds))),
        (voters.exclusive_voters(v), voters.exclusive_voters(v, dao_start=ds)),
    ]
    for direct, from_rollups in pairs:
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, from_rollups.collect()))
