"""A small hand-worked example: three DAOs, seven votes, seven proposal events.

A, B and C were created in January 2023 and are whitelisted; C has no activity.
The expected values were worked out by hand from the definitions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ballotlake import schemas
from ballotlake.operators import ecosystem, leaderboard, popularity, power, proposals, voters

from .helpers import rows

A = "aaaaaaaa-0000-0000-0000-000000000000"
B = "bbbbbbbb-0000-0000-0000-000000000000"
C = "cccccccc-0000-0000-0000-000000000000"
AS_OF = "2024-03-15 12:00:00"


def t(text):
    return dt.datetime.fromisoformat("2024-" + text)


def epoch(text):
    return int(t(text).replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(scope="module")
def example(spark):
    votes = spark.createDataFrame([
        (d, t(ts).date(), t(ts), p, v, "app", "1", float(vp), [float(vp)], "final")
        for d, p, v, ts, vp in [
            (A, "p1", "u1", "01-10 10:00", 10), (A, "p1", "u2", "01-11 10:00", 4),
            (A, "p2", "u1", "03-01 10:00", 20), (A, "p2", "u1", "03-01 10:00", 20),
            (A, "p2", "u3", "03-15 09:00", 4), (B, "p3", "u1", "02-15 10:00", 1),
            (B, "p3", "u4", "02-16 10:00", 2),
        ]
    ], schemas.VOTES)
    events = []
    for d, p, created, end, et, state, spam, total, n in [
        (A, "p1", "01-09", "01-12", "01-09", "active", False, 0, 0),
        (A, "p1", "01-09", "01-12", "01-12", "succeeded", False, 14, 2),
        (A, "p2", "02-29", "03-03", "02-29", "active", False, 0, 0),
        (A, "p2", "02-29", "03-03", "03-03", "succeeded", False, 24, 2),
        (A, "p2", "02-29", "03-03", "03-04", "defeated", False, 24, 2),
        (B, "p3", "02-15", "02-18", "02-15", "active", False, 0, 0),
        (B, "p3", "02-15", "02-18", "02-18", "succeeded", True, 3, 2),
    ]:
        first = not any(e[0] == d and e[4] == p for e in events)
        events.append((d, "core.proposal.created" if first else "core.proposal.updated", t(created).date(),
                       t(created + " 00:00"), p, "1", "[]", "x", "basic", "t", "b", ["For"], 0,
                       epoch(end + " 00:00"), 0.0, state, [], "", float(total), 0, n, t(et + " 00:00"), spam))
    props = spark.createDataFrame(events, schemas.PROPOSALS)
    daos = spark.createDataFrame(
        [(d, "dao_created", dt.date(2023, 1, 5), dt.datetime(2023, 1, 5), "1", "[]", [], 0, 0, dt.datetime(2023, 1, 5))
         for d in (A, B, C)], schemas.DAOS)
    prices = spark.createDataFrame(
        [(A, t("03-14 13:00").date(), t("03-14 13:00"), 2.0), (A, t("03-15 11:00").date(), t("03-15 11:00"), 2.5),
         (B, t("03-15 11:00").date(), t("03-15 11:00"), 1.0)], schemas.TOKEN_PRICE)
    whitelist = spark.createDataFrame([(d, d, "TOP", False, dt.date(2023, 1, 5)) for d in (A, B, C)],
                                      schemas.WHITELIST)
    additives = spark.createDataFrame([], schemas.INDEX_ADDITIVE)
    return votes, props, daos, prices, whitelist, additives


def test_daily_active_voters_b(example):
    got = rows(voters.daily_active_voters(example[0], AS_OF, dao_id=B), "period_started")
    assert len(got) == 30
    nonzero = {r[1]: (r[2], r[3]) for r in got if r[2] or r[3]}
    assert nonzero == {dt.date(2024, 2, 16): (1, 1)}


def test_monthly_active_voters_a(example):
    got = [(r[1].month, r[2], r[3]) for r in rows(voters.monthly_active_voters(example[0], dao_id=A), "period_started")]
    assert got == [(1, 2, 2), (2, 0, 0), (3, 2, 1)]


def test_buckets_exclusive_and_overlap(example):
    v = example[0]
    assert [r[3] for r in rows(voters.voter_buckets(v, dao_id=A), "bucket")] == [2, 1, 0, 0, 0, 0]
    assert rows(voters.exclusive_voters(v, dao_id=A)) == [(A, 2, 3)]
    assert rows(voters.exclusive_voters(v, dao_id=C)) == [(C, 0, 0)]
    (m,) = rows(voters.mutual_daos(v, dao_id=A))
    assert m[:4] == (A, 1, B, 1) and m[4] == pytest.approx(100 / 3)


def test_new_proposals_and_outcomes(example):
    p = example[1]
    got = rows(proposals.daily_new_proposals(p, AS_OF, dao_id=B), "period_started")
    assert len(got) == 30 and got[0][1:] == (dt.date(2024, 2, 15), 1, 1)
    assert rows(proposals.proposal_outcomes(p, dao_id=A)) == [(A, 1, 2)]


def test_top_voters_and_totals(example):
    v = example[0]
    got = [(r[2], round(r[3], 6), r[4]) for r in rows(voters.top_voters(v, dao_id=A), "rank")]
    assert got == [("u1", 16.666667, 2), ("u3", 4.0, 1), ("u2", 4.0, 1)]
    (tot,) = rows(voters.voting_power_totals(v, dao_id=A))
    assert tot[1] == pytest.approx(24.666667, rel=1e-6) and tot[2] == 3


def test_ecosystem(example):
    v, p = example[0], example[1]
    assert rows(ecosystem.voter_period_totals(v, 28, AS_OF)) == [(2, 1, 2, 1)]
    assert rows(ecosystem.proposal_period_totals(p, 28, AS_OF)) == [(1, 1, 1, 1)]
    assert [(r[0].month, r[1], r[2]) for r in rows(ecosystem.ecosystem_monthly_daos(p), "period_started")] == [
        (1, 1, 1), (2, 2, 1)]
    assert [(r[0].month, r[1], r[2]) for r in rows(ecosystem.ecosystem_monthly_voters(v), "period_started")] == [
        (1, 2, 2), (2, 2, 1), (3, 2, 1)]


def test_popularity(example):
    votes, props, daos, _, _, additives = example
    got = dict(rows(popularity.popularity_index(daos, props, votes, additives, AS_OF)))
    assert got[A] == pytest.approx(5 + 2 + 3 * math.log2(3) + 0.3 * (2 + 3 * math.log2(3)))
    assert got[A] == pytest.approx(13.781354, abs=1e-6)
    assert got[B] == pytest.approx(10.2) and got[C] == pytest.approx(5.0)


def test_leaderboard(example):
    votes, props, daos, prices, whitelist, _ = example
    got = rows(leaderboard.top_daos(daos, props, prices, whitelist, "other", "1M", "24H", AS_OF))
    assert got == [(1, A, 2, 1, 24.0, 60.0, 2.5, 25.0)]


@pytest.mark.parametrize("values,min_balance,bounds,counts,cut,overflow,total", [
    ((0.5, 3, 20), 0, [2, 4, 8, 16, 32], [1, 1, 0, 0, 1], 0, 0, 23.5),
    ((0.5, 3, 20), 1, [6, 12, 24], [1, 0, 1], 1, 0, 23.5),
    ((0.5, 3, 20), 100, [], [], 3, 0, 23.5),
    ((1.25, 2.25), 0, [2], [1], 0, 1, 1.25),
    ((5, 10), 0, [10, 20], [1, 1], 0, 0, 15.0),
])
def test_histogram_cases(spark, values, min_balance, bounds, counts, cut, overflow, total):
    v = spark.createDataFrame(
        [(A, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), "p", f"u{i}", "app", "1", float(x), [float(x)], "final")
         for i, x in enumerate(values)], schemas.VOTES)
    p = spark.createDataFrame([(A, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), 1.0)], schemas.TOKEN_PRICE)
    vals = power.voter_values(v, p)
    hist = rows(power.voter_value_histogram(vals, p, min_balance), "bin")
    assert [r[2] for r in hist] == bounds and [r[3] for r in hist] == counts
    (s,) = rows(power.voter_value_summary(vals, p, min_balance))
    assert (s[3], s[6]) == (cut, overflow) and s[4] == pytest.approx(total)


@pytest.mark.parametrize("spread,expected", [
    ({1: 4, 3: 2, 7: 2, 12: 1}, [9, 5, 3, 1]),
    ({1: 4, 7: 2, 12: 1}, [7, 3, 3, 1]),
])
def test_cumulative_buckets(spark, spread, expected):
    data = []
    for n, how_many in spread.items():
        for j in range(how_many):
            data += [(A, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), f"p{k}", f"v{n}-{j}", "app", "1", 1.0, [1.0],
                      "final") for k in range(n)]
    v = spark.createDataFrame(data, schemas.VOTES)
    got = rows(voters.voter_buckets_cumulative(v).orderBy("threshold"))
    assert [r[3] for r in got] == expected and [r[2] for r in got] == ["1", "2", "5", "10+"]
    assert rows(v.select(F.countDistinct("voter")))[0][0] == expected[0]


def test_late_votes(example):
    votes, props = example[0], example[1]
    got = rows(proposals.late_votes(votes, props), "dao_id")
    assert got == [(A, 5, 5, 1, 0.2), (B, 2, 2, 0, 0.0)]
