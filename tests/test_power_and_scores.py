import datetime as dt
import math

import pytest

from ballotlake import schemas
from ballotlake.operators import leaderboard, popularity, power

from .helpers import DAO_A, DAO_B, DAO_C, proposals, rows, votes

AS_OF = "2026-09-20 12:00:00"


def prices(spark, data):
    return spark.createDataFrame(
        [(d, dt.datetime.fromisoformat(t).date(), dt.datetime.fromisoformat(t), float(p)) for d, t, p in data],
        schemas.TOKEN_PRICE,
    )


def test_latest_price_prefers_latest_then_highest(spark):
    p = prices(spark, [(DAO_A, "2026-01-01 00:00:00", 5), (DAO_A, "2026-02-01 00:00:00", 2),
                       (DAO_A, "2026-02-01 00:00:00", 3), (DAO_B, "2020-01-01 00:00:00", 0)])
    assert rows(power.latest_token_price(p), "dao_id") == [(DAO_A, 3.0), (DAO_B, 0.0)]


def test_histogram_bins_and_summary_reconcile(spark):
    # values 0.5 (cut), 1, 3, 7.9 at price 1: base 1, top 7.9 -> n = 3 bins with bounds 2, 4, 8
    v = votes(spark, [(DAO_A, "2026-01-01 00:00:00", "p", voter, vp)
                      for voter, vp in (("a", 0.5), ("b", 1), ("c", 3), ("d", 7.9))])
    p = prices(spark, [(DAO_A, "2026-01-01 00:00:00", 1)])
    values = power.voter_values(v, p)
    hist = rows(power.voter_value_histogram(values, p), "bin")
    assert hist == [(DAO_A, 0, 2.0, 1, 1.0), (DAO_A, 1, 4.0, 1, 3.0), (DAO_A, 2, 8.0, 1, 7.9)]
    summary = rows(power.voter_value_summary(values, p))
    assert summary == [(DAO_A, 1.0, 4, 1, pytest.approx(12.4), 0.5, 0)]


def test_histogram_overflow_past_floored_last_bound(spark):
    # base 1.5, top 5.9: n = 2 (1.5*2 <= 5.9 < 1.5*4), bounds floor(3)=3, floor(6)=6; 5.9 fits.
    # base 1.5, top 6.5 would give n = 3; instead use top 2.9 with base 1.45: n = 2, bounds 2 and 5
    v = votes(spark, [(DAO_A, "2026-01-01 00:00:00", "p", voter, vp) for voter, vp in (("a", 1.45), ("b", 5.7))])
    p = prices(spark, [(DAO_A, "2026-01-01 00:00:00", 1)])
    values = power.voter_values(v, p)
    hist = rows(power.voter_value_histogram(values, p), "bin")
    # n: 1.45 * 2 = 2.9 <= 5.7, 1.45 * 4 = 5.8 > 5.7 -> n = 2; bounds floor(2.9) = 2, floor(5.8) = 5
    assert [(r[1], r[2], r[3]) for r in hist] == [(0, 2.0, 1), (1, 5.0, 0)]
    summary = rows(power.voter_value_summary(values, p))
    assert summary[0][-1] == 1 and summary[0][4] == pytest.approx(1.45)


def test_unpriced_daos_have_no_histogram(spark):
    v = votes(spark, [(DAO_A, "2026-01-01 00:00:00", "p", "a", 5)])
    p = prices(spark, [(DAO_A, "2026-01-01 00:00:00", 0)])
    values = power.voter_values(v, p)
    assert rows(values) == [(DAO_A, "a", 0.0)]
    assert power.voter_value_histogram(values, p).count() == 0
    assert power.voter_value_summary(values, p).count() == 0


def _daos(spark, data):
    return spark.createDataFrame(
        [(d, et, dt.date.fromisoformat(day), dt.datetime.fromisoformat(day + " 00:00:00"), "1", "null", [], 0, 0,
          dt.datetime.fromisoformat(day + " 00:00:00")) for d, et, day in data],
        schemas.DAOS,
    )


def test_idle_known_dao_scores_five_and_additive_latest_start_wins(spark):
    daos = _daos(spark, [(DAO_A, "dao_created", "2026-01-01"), (DAO_B, "dao_updated", "2026-01-01")])
    adds = spark.createDataFrame(
        [(DAO_B, 2.0, dt.date(2026, 1, 1), None), (DAO_B, -1.0, dt.date(2026, 9, 1), dt.date(2026, 9, 20)),
         (DAO_B, 9.0, dt.date(2026, 10, 1), None)],
        schemas.INDEX_ADDITIVE,
    )
    v = votes(spark, [(DAO_C, "2026-09-01 00:00:00", "p", "a", 1)])   # activity of an unknown DAO is not scored
    props = proposals(spark, [{"dao_id": DAO_C}])
    got = dict(rows(popularity.popularity_index(daos, props, v, adds, AS_OF)))
    assert got == {DAO_A: pytest.approx(5.0), DAO_B: pytest.approx(4.0)}


def test_popularity_formula(spark):
    daos = _daos(spark, [(DAO_A, "dao_created", "2026-01-01")])
    data = [(DAO_A, "2026-09-01 00:00:00", f"p{i % 6}", f"v{i}", 1) for i in range(6)]
    data += [(DAO_A, "2020-01-01 00:00:00", "old", "w", 1)]
    v = votes(spark, data)
    props = proposals(spark, [{"proposal_id": "p0", "created_at": "2026-09-01 00:00:00"}])
    adds = spark.createDataFrame([], schemas.INDEX_ADDITIVE)
    # p0 has only one voter: not qualified, so P = 0
    expected = 5 * 1 + (math.log2(6) + 3 * math.log2(6)) + 0.3 * (math.log2(7) + 3 * math.log2(7))
    got = rows(popularity.popularity_index(daos, props, v, adds, AS_OF))
    assert got == [(DAO_A, pytest.approx(expected))]


def test_leaderboard_excludes_spam_and_canceled_and_ranks(spark):
    wl = spark.createDataFrame(
        [(DAO_A, "x", "TOP", False, dt.date(2026, 1, 1)), (DAO_B, "y", "TOP", False, dt.date(2026, 1, 1)),
         (DAO_C, "z", "TOP", False, dt.date(2026, 1, 1)), (DAO_C, "z", "TOP", True, dt.date(2026, 1, 1))],
        schemas.WHITELIST,
    )
    assert sorted(r[0] for r in leaderboard.whitelisted_daos(wl).collect()) == [DAO_A, DAO_B]
    daos = _daos(spark, [(DAO_A, "dao_created", "2020-01-01")])
    p = prices(spark, [(DAO_A, "2026-09-20 10:00:00", 2), (DAO_A, "2026-09-15 10:00:00", 1),
                       (DAO_B, "2026-09-20 11:00:00", 1)])
    end = int(dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc).timestamp())
    props = proposals(spark, [
        {"dao_id": DAO_A, "proposal_id": "a", "end": end, "scores_total": 10.0, "votes": 3},
        {"dao_id": DAO_A, "proposal_id": "b", "end": end, "scores_total": 30.0, "votes": 4},
        {"dao_id": DAO_A, "proposal_id": "c", "end": end, "scores_total": 99.0, "votes": 9, "spam": True},
        {"dao_id": DAO_A, "proposal_id": "d", "end": end, "scores_total": 99.0, "votes": 9, "state": "canceled"},
        {"dao_id": DAO_B, "proposal_id": "e", "end": end, "scores_total": 100.0, "votes": 1},
    ])
    board = rows(leaderboard.top_daos(daos, props, p, wl, "other", "1M", "1W", AS_OF), "rank")
    assert board == [
        (1, DAO_B, 1, 1, 100.0, 100.0, 1.0, 0.0),
        (2, DAO_A, 7, 2, 20.0, 40.0, 2.0, 100.0),
    ]
