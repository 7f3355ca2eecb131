"""Several reports in one table: a row per value, named by ``report``, ``item`` and ``measure``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.daos import checked_dao_id, only_dao
from ..session import materialize
from . import ecosystem, power, proposals, rollups, voters


def in_long_form(report: str, rows: DataFrame, item: str | None = None, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """(``report``, ``dao_id``, ``item``, ``measure``, ``value``): a row for each number in ``rows``.

    ``item`` is the column that tells a DAO's rows apart; without one it is the empty text.  ``dao_id`` is
    null if ``rows`` have none."""
    numbers = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name not in (item, *leave_out)]
    measures = F.array(*(F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers))
    dao = F.col("dao_id") if "dao_id" in rows.columns else F.lit(None).cast("string")
    return rows.select(F.lit(report).alias("report"), dao.alias("dao_id"), (F.col(item).cast("string") if item else F.lit("")).alias("item"), F.inline(measures))


def busiest_dao(votes: DataFrame, logged: DataFrame) -> str:
    """The DAO with the most distinct voters among those with ``logged`` proposals; at a tie the smallest id."""
    counts = votes.join(logged, "dao_id", "left_semi").groupBy("dao_id").agg(F.count_distinct("voter").alias("voters"))
    first = counts.orderBy(F.desc("voters"), "dao_id").first()
    if first is None:
        raise ValueError("no DAO has both votes and proposals")
    return first["dao_id"]


def dao_report(votes: DataFrame, logged: DataFrame, prices: DataFrame, dao_id: str, as_of) -> DataFrame:
    """All reports on one DAO: activity, participation, proposals, outcomes, top voters, allied DAOs, and voting power in money.

    The DAO's votes and its voters' other DAOs are read once each and stored; every report starts from
    these.  Returns ``report``, ``item``, ``measure``, ``value``.  A DAO without a token price has no
    value reports."""
    dao_id = checked_dao_id(dao_id)
    own = materialize(only_dao(votes, dao_id).select("dao_id", "voter", "proposal_id", "created_at", "vp"))
    edges = materialize(voters.voter_dao_edges(votes, dao_id=dao_id).select("dao_id", "voter"))
    events = materialize(only_dao(logged, dao_id).select("dao_id", "proposal_id", "created_at", "event_time", "state", "spam"))
    ticks = only_dao(prices, dao_id)
    values = materialize(power.voter_values(own, ticks, 0, as_of, dao_id))
    parts = [
        in_long_form("daily_active_voters", voters.daily_active_voters(own, as_of, dao_id=dao_id), "period_started"),
        in_long_form("monthly_active_voters", voters.monthly_active_voters(own, dao_id=dao_id), "period_started"),
        in_long_form("voter_buckets", voters.voter_buckets(own, dao_id), "bucket"),
        in_long_form("voter_buckets_cumulative", voters.voter_buckets_cumulative(own, dao_id=dao_id), "threshold"),
        in_long_form("exclusive_voters", voters.exclusive_voters(votes, edges, dao_id)),
        in_long_form("daily_new_proposals", proposals.daily_new_proposals(events, as_of, dao_id), "period_started"),
        in_long_form("monthly_new_proposals", proposals.monthly_new_proposals(events, dao_id=dao_id), "period_started"),
        in_long_form("proposal_outcomes", proposals.proposal_outcomes(events, dao_id)),
        in_long_form("top_voters", voters.top_voters(own, dao_id=dao_id), "voter", leave_out=("rank",)),
        in_long_form("voting_power_totals", voters.voting_power_totals(own, dao_id=dao_id)),
        in_long_form("mutual_daos", voters.mutual_daos(votes, dao_start=edges, dao_id=dao_id), "other_dao_id", leave_out=("rank",)),
        in_long_form("voter_value_histogram", power.voter_value_histogram(values, ticks, dao_id=dao_id), "bin"),
        in_long_form("voter_value_summary", power.voter_value_summary(values, ticks, dao_id=dao_id)),
    ]
    return reduce(DataFrame.unionByName, parts).drop("dao_id")


def voter_reports(dao_month: DataFrame) -> DataFrame:
    """Monthly active voters, exclusive voters, shared voters and the ecosystem's monthly voters, from stored states of ``dao_month_voters`` alone.

    The states tell every voter's DAOs and first months, so they are brought together by voter once, and all four reports
    count from that."""
    daos = voters.numbered_daos(dao_month.where("dao_id IS NOT NULL").select("dao_id")).select("dao_id", "dao")
    seen = rollups.by_voter(dao_month, daos)

    def named(rows: DataFrame, number: str = "dao_id") -> DataFrame:
        names = daos.select(F.col("dao").alias(number), F.col("dao_id").alias("name"))
        return rows.join(names, number, "left").withColumn(number, F.col("name")).drop("name")

    return reduce(DataFrame.unionByName, [
        in_long_form("monthly_active_voters", named(voters.monthly_active_voters(None, by_voter=seen)), "period_started"),
        in_long_form("exclusive_voters", named(voters.exclusive_voters(None, by_voter=seen))),
        in_long_form("mutual_daos", named(named(voters.mutual_daos(None, by_voter=seen)), "other_dao_id"), "other_dao_id"),
        in_long_form("ecosystem_monthly_voters", ecosystem.ecosystem_monthly_voters(None, by_voter=seen), "period_started"),
    ])
