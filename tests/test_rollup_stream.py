"""Streaming rollup maintenance equals the backfill for any split, restart and replay."""

import os

import pyarrow.parquet as pq

from ballotlake import schemas
from ballotlake.operators import rollups
from ballotlake.streaming.rollups import run_rollup_maintenance

from .helpers import DAO_A, votes


def _long(spark, root):
    merged = rollups.read_merged_rollups(spark, root)
    return merged, sorted(tuple(r) for r in rollups.rollups_long(
        merged["dao_month_voters"], merged["dao_voter_start"], merged["voter_start"]).collect())


def test_stream_equals_backfill_with_late_votes_and_replay(spark, data_dir, scratch):
    src = spark.read.schema(schemas.VOTES).parquet(os.path.join(data_dir, "sf0.001", "votes_raw.parquet"))
    # a late vote of an existing voter, dated before every other vote, arrives last
    some = src.select("dao_id", "voter").first()
    late = votes(spark, [(some.dao_id, "2021-06-01 00:00:00", "0xlate", some.voter, 1)])
    landing = os.path.join(scratch, "votes")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "votes_raw.parquet"))
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{i}.parquet"))
    stream_root, ckpt = os.path.join(scratch, "stream"), os.path.join(scratch, "ckpt")
    run_rollup_maintenance(spark, landing + "/", stream_root, ckpt, max_files_per_trigger=1)
    late.write.parquet(os.path.join(scratch, "late"))
    for f in os.listdir(os.path.join(scratch, "late")):
        if f.endswith(".parquet"):
            os.link(os.path.join(scratch, "late", f), os.path.join(landing, "z-late-" + f))
    run_rollup_maintenance(spark, landing + "/", stream_root, ckpt, max_files_per_trigger=1)

    backfill_root = os.path.join(scratch, "backfill")
    rollups.backfill_rollups(src.unionByName(late), backfill_root)
    merged_stream, stream_rows = _long(spark, stream_root)
    _, backfill_rows = _long(spark, backfill_root)
    assert stream_rows == backfill_rows
    first = [r for r in stream_rows if r[0] == "voter_start" and r[3] == some.voter][0]
    assert str(first[4]).startswith("2021-06-01")
    # a backfill written over the streamed states changes no merged result
    rollups.backfill_rollups(src.unionByName(late), stream_root)
    assert _long(spark, stream_root)[1] == backfill_rows
    # sketches merged across batches stay within 5% of the exact monthly counts
    est = {r[0]: r[1] for r in rollups.sketch_estimates(
        spark.read.schema(schemas.MONTH_VOTER_SKETCH).parquet(os.path.join(stream_root, "month_voter_sketch"))
    ).collect()}
    exact = {r[0]: r[1] for r in rollups.dao_month_voters(src.unionByName(late)).select("month_start", "voter")
             .distinct().groupBy("month_start").count().collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_month_voter_sketch_single_dao(spark):
    v = votes(spark, [(DAO_A, "2026-01-0%d 00:00:00" % (1 + i % 9), "p", f"v{i}", 1) for i in range(50)])
    est = rollups.sketch_estimates(rollups.month_voter_sketch(v)).collect()
    assert [(str(r[0]), r[1]) for r in est] == [("2026-01-01", 50.0)]
