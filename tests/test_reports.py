"""Reports in long form equal the single reports, and are answered from what they should be answered from."""

import os
import re

import pyarrow.parquet as pq
import pytest

from ballotlake import schemas
from ballotlake.plans import jobs
from ballotlake.plans.jobs import STANDARD_AS_OF
from ballotlake.sources.repair import lost_votes, restore_votes
from ballotlake.sources.tables import read_table

from .helpers import DAO_A, DAO_B, votes

def long(rows, report, key, leave_out=()):
    return {
        (report, r["dao_id"] if "dao_id" in r else None, str(r[key]) if key else "", name): pytest.approx(value)
        for r in (row.asDict() for row in rows.collect()) for name, value in r.items()
        if name not in {"dao_id", "label", "other_dao_id", "period_started", key, *leave_out} and not isinstance(value, str)
    }


def test_report_on_one_dao(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    counts = read_table(spark, root, "votes_raw").join(read_table(spark, root, "proposals_raw"), "dao_id", "left_semi").groupBy("dao_id").agg({"voter": "approx_count_distinct"})
    got = {(r["report"], r["item"], r["measure"]): r["value"] for r in jobs.dao_report(spark, root).collect()}
    dao = max(counts.collect(), key=lambda r: r[1])["dao_id"]
    named = {"dao_id": dao}
    expected = {}
    for report, key, leave_out in (
        ("daily_active_voters", "period_started", ()), ("monthly_active_voters", "period_started", ()), ("voter_buckets", "bucket", ()),
        ("voter_buckets_cumulative", "threshold", ()), ("exclusive_voters", None, ()), ("daily_new_proposals", "period_started", ()),
        ("monthly_new_proposals", "period_started", ()), ("proposal_outcomes", None, ()), ("top_voters", "voter", ("rank",)),
        ("voting_power_totals", None, ()), ("mutual_daos", "other_dao_id", ("rank",)), ("voter_value_histogram", "bin", ()), ("voter_value_summary", None, ()),
    ):
        whole = getattr(jobs, report)(spark, root).where(f"dao_id = '{dao}'")
        expected |= {(r, i, m): v for (r, _, i, m), v in long(whole, report, key, leave_out).items()}
    assert got == expected and len({r for r, _, _ in got}) >= 11
    assert jobs.dao_report(spark, root, **named, as_of=STANDARD_AS_OF).count() == len(got)
    with pytest.raises(ValueError):
        jobs.dao_report(spark, root, dao_id="nobody")


def test_live_reports_equal_those_over_all_votes(spark, data_dir, scratch):
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "votes_raw.parquet"))
    os.makedirs(f"{scratch}/votes_raw.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(half), f"{scratch}/votes_raw.parquet/late-first.parquet")
    jobs.live_voter_reports(spark, scratch, out=f"{scratch}/out")
    pq.write_table(table.slice(0, half), f"{scratch}/votes_raw.parquet/rest.parquet")
    for _ in range(2):  # the second run finds nothing new
        live = jobs.live_voter_reports(spark, scratch, out=f"{scratch}/out", max_files_per_trigger=1)
    assert not any("votes_raw" in name for name in live.inputFiles())
    plan = live._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(dao\w*#\d+, other", plan)  # pairs of DAOs stay where they are counted
    assert not re.search(r"\bvoter#\d+", plan)  # voters are brought together once, and the reports need their names no more
    for rollup in ("dao_month_voters", "dao_voter_start"):
        files = spark.read.parquet(f"{scratch}/out/rollups/{rollup}").select("batch_id", "voter", "_metadata.file_name").distinct()
        assert files.groupBy("batch_id", "voter").count().where("count > 1").isEmpty()
    expected = {}
    for report, key in (("monthly_active_voters", "period_started"), ("exclusive_voters", None), ("mutual_daos", "other_dao_id"), ("ecosystem_monthly_voters", "period_started")):
        expected |= long(getattr(jobs, report)(spark, scratch), report, key)
    assert {(r["report"], r["dao_id"], r["item"], r["measure"]): r["value"] for r in live.collect()} == expected


def test_lost_votes_are_put_back_once(spark, scratch):
    log = votes(spark, [(DAO_A, "2026-01-01 00:00:00", "p", "a", 1)] * 2 + [(DAO_A, "2026-01-01 00:00:00", "", "a", 1)])
    delivered = votes(spark, [
        (DAO_A, "2026-01-01 00:00:00", "p", "a", 9), (DAO_A, "2026-01-01 00:00:00", "", "a", 1),  # known, whatever their power
        (DAO_B, "2026-01-01 00:00:00", "p", "a", 1), (DAO_B, "2026-01-01 00:00:00", "p", "a", 1), (DAO_B, "2026-01-01 00:00:00", "p", "a", 2),
        (DAO_A, "2026-01-01 00:00:01", "p", "a", 1), (DAO_A, "2026-01-01 00:00:00", "p", "A", 1), (DAO_A, "2026-01-01 00:00:00", "", "", 1)])
    nobody = delivered.limit(1).selectExpr("* except (voter)", "cast(null as string) voter").select(*schemas.VOTES.fieldNames())
    delivered = delivered.unionByName(nobody)
    restored = restore_votes(delivered, log, f"{scratch}/log")
    assert restored.count() == 6
    repaired = spark.read.schema(schemas.VOTES).parquet(f"{scratch}/log")
    assert repaired.count() == 9 and lost_votes(delivered, repaired).isEmpty()
