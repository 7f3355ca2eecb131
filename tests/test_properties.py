"""Properties of the voter reports on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballotlake import schemas
from ballotlake.operators import power, voters

DAOS = ["11111111-1111-1111-1111-111111111111", "22222222-2222-2222-2222-222222222222"]

vote_rows = st.lists(
    st.tuples(
        st.sampled_from(DAOS),
        st.integers(0, 400),                          # days after 2026-01-01
        st.sampled_from(["p1", "p2", "p3", "p4", "p5", "p6", ""]),
        st.sampled_from(["a", "A", "b", "c", "d", "e"]),
        st.floats(0, 1000, allow_nan=False),
    ),
    min_size=1, max_size=40,
)


def _votes(spark, rows):
    base = dt.datetime(2026, 1, 1)
    data = [(d, (base + dt.timedelta(days=k)).date(), base + dt.timedelta(days=k, hours=k % 24), p, v, "app", "1",
             float(vp), [float(vp)], "final") for d, k, p, v, vp in rows]
    return spark.createDataFrame(data, schemas.VOTES)


SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@settings(**SETTINGS)
@given(vote_rows)
def test_bands_and_thresholds(spark, rows):
    v = _votes(spark, rows)
    distinct = {d: len({r[3] for r in rows if r[0] == d}) for d in DAOS}
    buckets = {}
    for r in voters.voter_buckets(v).collect():
        buckets[r.dao_id] = buckets.get(r.dao_id, 0) + r.voters
    assert buckets == {d: n for d, n in distinct.items() if n}
    cum = {}
    for r in voters.voter_buckets_cumulative(v).orderBy("threshold").collect():
        cum.setdefault(r.dao_id, []).append(r.voters)
    for d, counts in cum.items():
        assert counts[0] == distinct[d]
        assert counts == sorted(counts, reverse=True)


@settings(**SETTINGS)
@given(vote_rows)
def test_new_never_exceeds_active_and_sums_to_voters(spark, rows):
    v = _votes(spark, rows)
    monthly = voters.monthly_active_voters(v).collect()
    assert all(r.new_voters <= r.active_voters for r in monthly)
    sums = {}
    for r in monthly:
        sums[r.dao_id] = sums.get(r.dao_id, 0) + r.new_voters
    assert sums == {d: len({r[3] for r in rows if r[0] == d}) for d in {r[0] for r in rows}}
    daily = voters.daily_active_voters(v, "2026-09-20 12:00:00").collect()
    assert all(r.new_voters <= r.active_voters for r in daily)


@settings(**SETTINGS)
@given(vote_rows, st.floats(0.01, 50, allow_nan=False))
def test_histogram_accounts_for_every_voter(spark, rows, price):
    v = _votes(spark, rows)
    p = spark.createDataFrame([(d, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1), float(price)) for d in DAOS],
                              schemas.TOKEN_PRICE)
    values = power.voter_values(v, p)
    hist = power.voter_value_histogram(values, p).groupBy("dao_id").agg(F.sum("voters").alias("binned"))
    summary = power.voter_value_summary(values, p).join(hist, "dao_id", "left").collect()
    for r in summary:
        assert r.voters_cut + (r.binned or 0) + r.voters_overflow == r.voters_total


def test_plans_use_no_python_functions(spark, data_dir):
    import os

    from ballotlake.plans import jobs

    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.monthly_active_voters, jobs.mutual_daos, jobs.voter_value_summary, jobs.top_voters_report,
                jobs.popularity_index, jobs.message_quarantine, jobs.top_daos):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark, data_dir):
    import os

    from ballotlake.plans import jobs

    plan = jobs.top_voters(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


series_rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 60), st.integers(1, 9)),
    min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]),
)


@settings(**SETTINGS)
@given(series_rows, st.one_of(st.none(), st.tuples(st.integers(0, 30), st.integers(20, 70))))
def test_fill_gaps_keeps_rows_and_fills_every_point(spark, rows, bounds):
    from ballotlake.functions.series import fill_gaps

    base = dt.date(2026, 1, 1)
    df = spark.createDataFrame([(k, base + dt.timedelta(days=d), n) for k, d, n in rows],
                               "key string, day date, n bigint")
    if bounds is None:
        out = fill_gaps(df, ["key"], "day", "day")
    else:
        out = fill_gaps(df, ["key"], "day", "day", base + dt.timedelta(days=bounds[0]),
                        base + dt.timedelta(days=bounds[1]))
    got = {(r.key, r.day): r.n for r in out.collect()}
    assert len(got) == out.count()
    for k, d, n in rows:
        assert got[(k, base + dt.timedelta(days=d))] == n
    for key in {r[0] for r in rows}:
        own = sorted(base + dt.timedelta(days=r[1]) for r in rows if r[0] == key)
        lo = own[0] if bounds is None else base + dt.timedelta(days=bounds[0])
        hi = own[-1] if bounds is None else base + dt.timedelta(days=bounds[1])
        span = {lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)}
        have = {d for (k, d) in got if k == key}
        assert span <= have
        assert have - span == {d for d in own if d not in span}
        assert all(got[(key, d)] == 0 for d in have if d not in set(own))
