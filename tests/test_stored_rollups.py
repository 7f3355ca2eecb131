"""Reports answered from stored rollups, or for one DAO, equal those over all votes."""

import os

import pytest

from ballotlake.operators import ecosystem, popularity, proposals, rollups
from ballotlake.plans import jobs

from .helpers import DAO_A, DAO_B, rows, votes
from .helpers import proposals as proposal_log


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("rollups"))
    rollups.backfill_rollups(spark.read.parquet(f"{root}/votes_raw.parquet"), folder)
    return folder


@pytest.mark.parametrize("job", [
    jobs.daily_active_voters, jobs.monthly_active_voters, jobs.monthly_active_voters_window, jobs.exclusive_voters,
    jobs.mutual_daos, jobs.ecosystem_monthly_voters, jobs.ecosystem_monthly_voters_approx])
def test_rollups_give_the_same_report(spark, root, stored, job):
    assert sorted(rows(job(spark, root, rollup_root=stored))) == sorted(rows(job(spark, root)))


@pytest.mark.parametrize("job", [
    jobs.monthly_active_voters, jobs.exclusive_voters, jobs.voter_buckets, jobs.top_voters_report, jobs.monthly_new_proposals, jobs.voter_value_summary])
def test_one_dao_has_its_rows_of_the_full_report(spark, root, job):
    full = job(spark, root)
    dao = full.agg({"dao_id": "max"}).first()[0]
    assert sorted(rows(job(spark, root, dao_id=dao))) == sorted(rows(full.where(full.dao_id == dao)))


def test_a_late_vote_reaches_the_stored_rollups(spark, scratch):
    folder, log = f"{scratch}/rollups", f"{scratch}/votes_raw.parquet"
    votes(spark, [(DAO_A, "2026-03-05 00:00:00", "p", "a", 1)]).write.parquet(log)
    jobs.monthly_active_voters_from_rollups(spark, scratch, out=folder)
    votes(spark, [(DAO_A, "2026-02-05 00:00:00", "p", "a", 1)]).write.mode("append").parquet(log)
    got = jobs.monthly_active_voters_from_rollups(spark, scratch, out=folder)
    assert [(str(r[1]), *r[2:]) for r in rows(got, "period_started")] == [("2026-02-01", 1, 1), ("2026-03-01", 1, 0)]


def test_estimated_monthly_voters_are_exact_for_few(spark):
    log = votes(spark, [(d, f"2026-0{m}-10 00:00:00", "p", f"v{i}", 1) for d in (DAO_A, DAO_B) for m in (1, 3) for i in range(m * 5)])
    assert [tuple(r)[1:] for r in ecosystem.ecosystem_monthly_voters_approx(log).orderBy("period_started").collect()] == [
        (5.0, 5.0), (0.0, 0.0), (15.0, 10.0)]


def test_published_popularity(spark, scratch):
    scores = spark.createDataFrame([(DAO_A, 12.5), (DAO_B, -1.0)], "dao_id string, popularity_index double")
    popularity.publish_popularity_index(scores, f"{scratch}/out")
    got = spark.read.schema("subject string, key string, value string").json(f"{scratch}/out")
    assert rows(got, "key") == [
        (popularity.POPULARITY_SUBJECT, DAO_A, f'{{"id":"{DAO_A}","popularity_index":12.5}}'),
        (popularity.POPULARITY_SUBJECT, DAO_B, f'{{"id":"{DAO_B}","popularity_index":-1.0}}')]


def test_turnout_of_a_lagging_and_of_an_unheard_proposal(spark):
    log = proposal_log(spark, [
        {"proposal_id": "p1", "votes": 1, "event_time": "2026-09-01 00:00:00"}, {"proposal_id": "p1", "votes": 2, "event_time": "2026-09-02 00:00:00"},
        {"proposal_id": "p2", "votes": 4}])
    cast = votes(spark, [(DAO_A, "2026-09-03 00:00:00", "p1", v, 1) for v in ("a", "b", "b", "c")])
    assert rows(proposals.proposal_turnout(log, cast), "proposal_id") == [
        (DAO_A, "p1", "active", 2, 3, -1), (DAO_A, "p2", "active", 4, 0, 4)]
