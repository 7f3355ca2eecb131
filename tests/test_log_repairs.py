"""Cleaned votes, periods of validity and recommendations on small worked examples."""

import random

from ballotlake.operators.proposals import proposal_history
from ballotlake.schemas import ZERO_UUID
from ballotlake.sources.repair import clean_votes, store_clean_votes

from .helpers import DAO_A, proposals, rows, ts, votes

DAY = "2026-01-01 00:00:00"


def test_clean_votes(spark, scratch):
    log = votes(spark, [
        (DAO_A, DAY, "p", "0xAb", 1), (DAO_A, DAY, "p", "0xaB", 1), (DAO_A.upper(), DAY, "p", "0XAB", 1), (DAO_A, DAY, "p", "0xab", 2),
        (DAO_A, DAY, "p", "0xAb\n", 1), (DAO_A, DAY, "p", "0xAg", 1), (DAO_A, DAY, "p", "Name.eth", 1), (DAO_A, DAY, None, None, 1),
        (ZERO_UUID, DAY, "p", "v", 1), (ZERO_UUID, DAY, "p", "v", 1), (DAO_A, DAY, "", "v", 1), (DAO_A, DAY, "p", "", 1),
    ])
    clean = store_clean_votes(log, f"{scratch}/log")
    assert clean.columns == log.columns
    kept = sorted((r["voter"] or "", r["vp"]) for r in clean.collect())
    assert kept == [("", 1), ("0xAb\n", 1), ("0xAg", 1), ("0xab", 1), ("0xab", 2), ("Name.eth", 1)]
    reasons = spark.read.parquet(f"{scratch}/log/quarantine").groupBy("reason").count()
    assert {r["reason"]: r["count"] for r in reasons.collect()} == {"no DAO": 2, "no proposal": 1, "no voter": 1}
    again, unusable = clean_votes(clean)
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.collect())) and unusable.isEmpty()


def test_history(spark):
    days = [f"2026-09-0{d} 00:00:00" for d in range(1, 8)]
    log = [{"event_time": days[i], "state": state, "spam": spam, "votes": n} for i, state, spam, n in [
        (0, "pending", False, 0), (1, "active", False, 1), (2, "active", False, 2), (2, "pending", True, 1), (3, "active", True, 2), (4, "pending", True, 2), (4, "pending", True, 2)]]
    log.append({"proposal_id": "p2", "event_time": days[5], "state": "closed"})
    got = rows(proposal_history(proposals(spark, log)).drop("dao_id"), "proposal_id", "valid_from")
    t = [ts(d) for d in days]
    assert got == [("p1", t[0], t[1], "pending", False), ("p1", t[1], t[3], "active", False), ("p1", t[3], t[4], "active", True),
                   ("p1", t[4], None, "pending", True), ("p2", t[5], None, "closed", False)]
