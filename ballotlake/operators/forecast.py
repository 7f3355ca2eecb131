"""How many voters a proposal will have in the end, from its first day of voting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import as_instant, lit_instant
from ..session import materialize
from .proposals import winning_event

#: Proposals whose mean counts as much as a group's own, so that small groups stay near what holds for all.
PRIOR = 3.0


def first_day_turnout(votes: DataFrame, proposals: DataFrame, known_by) -> DataFrame:
    """Per proposal its ``early_voters``, those with a vote by 24 hours after its start; ``half_day_voters``, by 12 hours; and ``final``, all
    its voters, which is null unless voting ended before ``known_by``."""
    key = ["dao_id", "proposal_id"]
    known = lit_instant(as_instant(known_by))
    contests = winning_event(proposals, "start", "end").select(*key, F.timestamp_seconds("start").alias("started_at"), F.timestamp_seconds("end").alias("ended_at"))
    voters = votes.groupBy(*key, "voter").agg(F.min("created_at").alias("at"))

    def by(hours: int):
        return F.count_if(F.col("at") <= F.col("started_at") + F.expr(f"INTERVAL {hours} HOURS"))

    return voters.join(contests, key).groupBy(*key, "started_at", "ended_at").agg(
        by(24).alias("early_voters"), by(12).alias("half_day_voters"), F.when(F.col("ended_at") < known, F.count("*")).alias("final"))


def turnout_forecast(votes: DataFrame, proposals: DataFrame, known_by="2026-01-01 00:00:00") -> DataFrame:
    """Per proposal that starts at ``known_by`` or later and has voters on its first day, how many it will have in the end.

    Learned from the proposals that ended before: the mean logarithm of final over first-day voters, by length of the voting in days, and how
    far the DAO and the size and pace of the first day depart from it.  Each mean is drawn towards no departure by ``PRIOR`` proposals.
    Without any such proposal the forecast is the number of voters so far, and it is never lower."""
    turnout = first_day_turnout(votes, proposals, known_by).where("early_voters > 0").withColumns({
        "days": F.least(F.ceil((F.unix_timestamp("ended_at") - F.unix_timestamp("started_at")) / 86400), F.lit(60)),
        "pace": F.struct(F.floor(F.log2("early_voters")).alias("size"), F.round(4 * F.col("half_day_voters") / F.col("early_voters")).alias("half")),
    })
    turnout = materialize(turnout)
    grown = F.log(F.col("final") / F.col("early_voters"))
    overall = turnout.agg(F.avg(grown)).first()[0] or 0.0
    learned = turnout.where("final IS NOT NULL").withColumn("rest", grown - overall)
    asked = turnout.where(F.col("started_at") >= lit_instant(as_instant(known_by))).withColumn("growth", F.lit(overall))
    for group in ("days", "dao_id", "pace"):
        means = learned.groupBy(group).agg((F.sum("rest") / (F.count("*") + PRIOR)).alias("mean"))
        learned = materialize(learned.join(means, group).withColumn("rest", F.col("rest") - F.col("mean")).drop("mean"))
        asked = asked.join(means, group, "left").withColumn("growth", F.col("growth") + F.coalesce("mean", F.lit(0.0))).drop("mean")
    return asked.select("dao_id", "proposal_id", "early_voters", (F.col("early_voters") * F.exp(F.greatest("growth", F.lit(0.0)))).alias("forecast"))
