"""Popularity index of DAOs.

With ``activity(V, W) = log2(max(W, 1)) + 3 x log2(max(V, 1))`` over distinct
voters V and distinct (voter, proposal) pairs W:

    popularity_index = 5 x ln(max(P, e)) + activity(recent) + 0.3 x activity(all time) + A

P counts recent proposals with a creation event and at least five distinct
voters, A is the manual adjustment in force.  Only DAOs with a DAO event are
scored; an idle one scores 5."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import created_since, lit_day, report_day

CREATED_EVENT = "core.proposal.created"
MIN_PROPOSAL_VOTERS = 5
POPULARITY_SUBJECT = "core.dao.popularity_updated"


def known_daos(daos: DataFrame) -> DataFrame:
    """Every distinct dao_id of the DAO log."""
    return daos.select("dao_id").distinct()


def qualified_proposal_counts(proposals: DataFrame, votes: DataFrame, days: int = 90, as_of=None) -> DataFrame:
    """Per DAO, distinct proposals created within ``days`` before T (through T)
    that have a creation event and at least five distinct voters over all time."""
    day = report_day(as_of)
    qualified = (
        votes.select("proposal_id", "voter").distinct()
        .groupBy("proposal_id").agg(F.count("*").alias("n"))
        .where(F.col("n") >= MIN_PROPOSAL_VOTERS)
    )
    created = proposals.where(
        (F.col("event_type") == CREATED_EVENT)
        & created_since(day - dt.timedelta(days=days))
        & ~created_since(day + dt.timedelta(days=1))
    ).select("dao_id", "proposal_id")
    return (
        created.join(qualified, "proposal_id", "left_semi").distinct()
        .groupBy("dao_id").agg(F.count("*").alias("total"))
    )


def _recent(days: int, day: dt.date):
    return created_since(day - dt.timedelta(days=days))


def dao_voter_counts(votes: DataFrame, days: int = 90, as_of=None) -> DataFrame:
    """Per DAO, distinct voters with a vote at most ``days`` before T, later included; 0 days = all time."""
    rows = votes.where(_recent(days, report_day(as_of))) if days else votes
    return rows.select("dao_id", "voter").distinct().groupBy("dao_id").agg(F.count("*").alias("total"))


def dao_vote_counts(votes: DataFrame, days: int = 90, as_of=None) -> DataFrame:
    """Per DAO, distinct (voter, proposal_id) pairs over ``dao_voter_counts``' range."""
    rows = votes.where(_recent(days, report_day(as_of))) if days else votes
    return rows.select("dao_id", "voter", "proposal_id").distinct().groupBy("dao_id").agg(F.count("*").alias("total"))


def dao_activity_measures(votes: DataFrame, days: int = 90, as_of=None) -> DataFrame:
    """The four vote measures of the score in one pass over the votes.

    Pairs, voters and DAOs are aggregated in turn, each combined map-side, so
    a hot DAO or voter is reduced before it is shuffled."""
    recent = _recent(days, report_day(as_of))
    pairs = (
        votes.select("dao_id", "voter", "proposal_id", recent.alias("r"))
        .groupBy("dao_id", "voter", "proposal_id").agg(F.max(F.col("r").cast("int")).alias("r"))
    )
    per_voter = pairs.groupBy("dao_id", "voter").agg(
        F.count("*").alias("w_all"), F.sum("r").alias("w_recent")
    )
    return per_voter.groupBy("dao_id").agg(
        F.count_if(F.col("w_recent") > 0).alias("voters_recent"),
        F.sum("w_recent").cast("long").alias("votes_recent"),
        F.count("*").alias("voters_all"),
        F.sum("w_all").cast("long").alias("votes_all"),
    )


def active_additives(additives: DataFrame, as_of) -> DataFrame:
    """Per DAO, the adjustment valid on T (both ends inclusive, null end open)
    that started last, the greatest (start_at, additive) winning."""
    day = lit_day(report_day(as_of))
    valid = additives.where((F.col("start_at") <= day) & (F.col("finish_at").isNull() | (F.col("finish_at") >= day)))
    return valid.groupBy("dao_id").agg(F.max_by("additive", F.struct("start_at", "additive")).alias("additive"))


def _activity(voters, pairs):
    return F.log2(F.greatest(pairs.cast("double"), F.lit(1.0))) + 3 * F.log2(F.greatest(voters.cast("double"), F.lit(1.0)))


def popularity_index(daos: DataFrame, proposals: DataFrame, votes: DataFrame, additives: DataFrame,
                     as_of, days: int = 90) -> DataFrame:
    """The popularity score of every known DAO; missing inputs count as 0."""
    p = qualified_proposal_counts(proposals, votes, days, as_of).withColumnRenamed("total", "p")
    m = dao_activity_measures(votes, days, as_of)
    a = active_additives(additives, as_of)
    joined = known_daos(daos).join(p, "dao_id", "left").join(m, "dao_id", "left").join(a, "dao_id", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    score = (
        5 * F.log(F.greatest(z("p").cast("double"), F.lit(math.e)))
        + _activity(z("voters_recent"), z("votes_recent"))
        + 0.3 * _activity(z("voters_all"), z("votes_all"))
        + F.coalesce(F.col("additive"), F.lit(0.0))
    )
    return joined.select("dao_id", score.alias("popularity_index"))


def popularity_messages(scores: DataFrame) -> DataFrame:
    """One message per DAO: ``subject, key, value`` with value
    ``{"id": ..., "popularity_index": ...}`` as JSON text."""
    return scores.select(
        F.lit(POPULARITY_SUBJECT).alias("subject"),
        F.col("dao_id").alias("key"),
        F.to_json(F.struct(F.col("dao_id").alias("id"), "popularity_index")).alias("value"),
    )


def publish_popularity_index(scores: DataFrame, path: str) -> None:
    """Write the messages as JSON lines to ``path``, a folder that must not exist yet."""
    popularity_messages(scores).write.mode("errorifexists").json(path)


# Equivalent SQL (DuckDB) for as_of 2026-09-20 12:00:00 UTC and 90 days.

KNOWN_DAOS_SQL = "SELECT DISTINCT dao_id FROM daos_raw"

QUALIFIED_PROPOSAL_COUNTS_SQL = """
SELECT dao_id, count(DISTINCT proposal_id) AS total FROM proposals_raw
WHERE event_type = 'core.proposal.created' AND created_day <= DATE '2026-09-20' AND created_day >= DATE '2026-06-22'
  AND proposal_id IN (SELECT proposal_id FROM votes_raw GROUP BY 1 HAVING count(DISTINCT voter) >= 5)
GROUP BY 1
"""

DAO_VOTER_COUNTS_SQL = """
SELECT dao_id, count(DISTINCT voter) AS total FROM votes_raw WHERE created_day >= DATE '2026-06-22' GROUP BY 1
"""

DAO_VOTE_COUNTS_SQL = """
SELECT dao_id, count(DISTINCT struct_pack(voter, proposal_id)) AS total FROM votes_raw
WHERE created_day >= DATE '2026-06-22' GROUP BY 1
"""

DAO_ACTIVITY_MEASURES_SQL = """
SELECT dao_id,
       count(DISTINCT voter) FILTER (WHERE created_day >= DATE '2026-06-22') AS voters_recent,
       count(DISTINCT struct_pack(voter, proposal_id)) FILTER (WHERE created_day >= DATE '2026-06-22') AS votes_recent,
       count(DISTINCT voter) AS voters_all,
       count(DISTINCT struct_pack(voter, proposal_id)) AS votes_all
FROM votes_raw GROUP BY 1
"""

ACTIVE_ADDITIVES_SQL = """
SELECT dao_id, additive FROM (
  SELECT dao_id, additive, row_number() OVER (PARTITION BY dao_id ORDER BY start_at DESC, additive DESC) AS rk
  FROM index_additive
  WHERE start_at <= DATE '2026-09-20' AND (finish_at IS NULL OR finish_at >= DATE '2026-09-20')) WHERE rk = 1
"""

POPULARITY_INDEX_SQL = """
WITH k AS (""" + KNOWN_DAOS_SQL + """), p AS (""" + QUALIFIED_PROPOSAL_COUNTS_SQL + """),
m AS (""" + DAO_ACTIVITY_MEASURES_SQL + """), a AS (""" + ACTIVE_ADDITIVES_SQL + """)
SELECT dao_id,
       5 * ln(greatest(coalesce(p.total, 0), exp(1)))
       + log2(greatest(coalesce(votes_recent, 0), 1)) + 3 * log2(greatest(coalesce(voters_recent, 0), 1))
       + 0.3 * (log2(greatest(coalesce(votes_all, 0), 1)) + 3 * log2(greatest(coalesce(voters_all, 0), 1)))
       + coalesce(a.additive, 0) AS popularity_index
FROM k LEFT JOIN p USING (dao_id) LEFT JOIN m USING (dao_id) LEFT JOIN a USING (dao_id)
"""
