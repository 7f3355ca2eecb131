"""Batches, sources and messages that must not be lost or mixed up."""

import datetime as dt
import json
import os
import shutil
from ballotlake.operators import popularity, rollups
from ballotlake.operators.voters import daily_active_voters_approx
from ballotlake.plans import jobs
from ballotlake.sources.tables import read_table
from ballotlake.streaming.rollups import run_rollup_maintenance

from .helpers import DAO_A, votes


def test_a_second_backfill_adds_new_votes(spark, scratch):
    first = votes(spark, [(DAO_A, "2026-01-01 00:00:00", "p", "a", 1)])
    more = votes(spark, [(DAO_A, "2026-01-02 00:00:00", "p", "b", 1)])
    rollups.backfill_rollups(first, scratch)
    rollups.backfill_rollups(first.unionByName(more), scratch)
    assert rollups.read_merged_rollups(spark, scratch)["dao_voter_start"].count() == 2


def test_streams_read_only_the_named_table(spark, data_dir, scratch):
    table = os.path.join(data_dir, "sf0.001", "votes_raw.parquet")
    shutil.copy(table, f"{scratch}/votes_raw.parquet")
    votes(spark, [(DAO_A, "2026-01-01 00:00:00", "p", "stranger", 1)]).write.parquet(f"{scratch}/votes_raw.parquet_old")
    run_rollup_maintenance(spark, f"{scratch}/votes_raw.parquet", f"{scratch}/rollups", f"{scratch}/checkpoint")
    assert rollups.read_merged_rollups(spark, f"{scratch}/rollups")["voter_start"].where("voter = 'stranger'").count() == 0


def test_date_filters_reach_the_scan(spark, data_dir):
    plan = jobs.dao_voter_counts(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "created_day" in plan.split("PushedFilters:")[1].split("ReadSchema")[0]


def test_rows_without_a_day_count(spark):
    rows = votes(spark, [(DAO_A, "2026-09-01 00:00:00", "p", "a", 1), (DAO_A, "2025-09-01 00:00:00", "p", "b", 1)])
    bare = rows.selectExpr("* except (created_day)", "cast(null as date) created_day")
    assert [r["total"] for r in popularity.dao_voter_counts(bare, 90, "2026-09-20 12:00:00").collect()] == [1]


def test_small_days_are_estimated_exactly(spark):
    rows = votes(spark, [(f"{i:08d}-1111-1111-1111-111111111111", "2026-09-10 00:00:00", "p", f"v{i}-{j}", 1) for i in range(300) for j in range(12)])
    got = daily_active_voters_approx(rows, "2026-09-20 12:00:00").where("active_voters > 0").collect()
    assert len(got) == 300 and {r["active_voters"] for r in got} == {12.0}


def test_the_quarantine_is_written(spark, data_dir, scratch):
    written = jobs.message_quarantine(spark, os.path.join(data_dir, "sf0.001"), out=f"{scratch}/quarantine")
    assert written.count() == spark.read.parquet(f"{scratch}/quarantine").count() > 0
