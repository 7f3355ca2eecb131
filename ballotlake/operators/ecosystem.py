"""Ecosystem analytics across all DAOs: period totals and monthly series.

``age`` is the number of calendar days from the UTC date of ``created_at`` to
T.  The current period is ``age <= days`` and the previous one
``days < age <= 2 x days``.  Votes after midnight of T are ignored; proposals
have no upper bound, so later dates fall in the current period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.series import fill_gaps
from ..functions.time import lit_day, lit_instant, midnight, report_day, utc_day, utc_month
from . import rollups


def _period(day_col, day: dt.date, days: int):
    age = F.datediff(lit_day(day), day_col)
    return F.when(age <= days, 0).when(age <= 2 * days, 1)


def voter_period_totals(votes: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Distinct voters and distinct (voter, proposal) pairs in the current and
    previous period; one row, zeros without votes."""
    day = report_day(as_of)
    cut = lit_instant(midnight(day))
    lo = lit_instant(midnight(day - dt.timedelta(days=2 * days)))
    window = votes.where((F.col("created_at") <= cut) & (F.col("created_at") >= lo))
    pairs = (
        window.select(_period(utc_day("created_at"), day, days).alias("p"), "voter", "proposal_id")
        .where(F.col("p").isNotNull())
        .distinct()
    )
    per_voter = pairs.groupBy("p", "voter").agg(F.count("*").alias("pairs"))
    return per_voter.agg(
        F.count_if(F.col("p") == 0).alias("voters"),
        F.count_if(F.col("p") == 1).alias("voters_prev"),
        F.coalesce(F.sum(F.when(F.col("p") == 0, F.col("pairs"))), F.lit(0)).cast("long").alias("votes"),
        F.coalesce(F.sum(F.when(F.col("p") == 1, F.col("pairs"))), F.lit(0)).cast("long").alias("votes_prev"),
    )


def proposal_period_totals(proposals: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Distinct DAOs that created proposals and distinct proposals in the
    current and previous period; every event counts, no upper bound."""
    day = report_day(as_of)
    lo = lit_instant(midnight(day - dt.timedelta(days=2 * days)))
    tagged = (
        proposals.where(F.col("created_at") >= lo)
        .select(_period(utc_day("created_at"), day, days).alias("p"), "dao_id", "proposal_id")
        .where(F.col("p").isNotNull())
    )
    per_period = tagged.groupBy("p").agg(
        F.count_distinct("dao_id").alias("d"), F.count_distinct("proposal_id").alias("n")
    )
    return per_period.agg(
        F.coalesce(F.max(F.when(F.col("p") == 0, F.col("d"))), F.lit(0)).cast("long").alias("daos"),
        F.coalesce(F.max(F.when(F.col("p") == 1, F.col("d"))), F.lit(0)).cast("long").alias("daos_prev"),
        F.coalesce(F.max(F.when(F.col("p") == 0, F.col("n"))), F.lit(0)).cast("long").alias("proposals"),
        F.coalesce(F.max(F.when(F.col("p") == 1, F.col("n"))), F.lit(0)).cast("long").alias("proposals_prev"),
    )


def ecosystem_totals(votes: DataFrame, proposals: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """The four period totals as rows ``metric, current_total, previous_total``
    in the order daos, proposals, voters, votes (a union of two one-row
    aggregates, each unpivoted)."""
    def row(order, metric, current, previous):
        return F.struct(F.lit(order).alias("o"), F.lit(metric).alias("metric"),
                        F.col(current).alias("current_total"), F.col(previous).alias("previous_total"))

    p = proposal_period_totals(proposals, days, as_of).select(
        F.inline(F.array(row(0, "daos", "daos", "daos_prev"), row(1, "proposals", "proposals", "proposals_prev")))
    )
    v = voter_period_totals(votes, days, as_of).select(
        F.inline(F.array(row(2, "voters", "voters", "voters_prev"), row(3, "votes", "votes", "votes_prev")))
    )
    return p.unionByName(v).orderBy("o").drop("o")


def _monthly(total: DataFrame, new: DataFrame, cast: str = "long") -> DataFrame:
    joined = total.join(new, "period_started", "full").select(
        "period_started",
        F.coalesce("total", F.lit(0)).cast(cast).alias("total"),
        F.coalesce("total_new", F.lit(0)).cast(cast).alias("total_new"),
    )
    return fill_gaps(joined, [], "period_started", "month")


def _first_period_counts(pairs: DataFrame, who: str) -> DataFrame:
    """From distinct (who, period_started) rows: per period, how many there are
    and how many have it as their first period (a window over each one's own
    periods, so no join)."""
    first = F.min("period_started").over(Window.partitionBy(who))
    return (
        pairs.select("period_started", (F.col("period_started") == first).alias("is_new"))
        .groupBy("period_started")
        .agg(F.count("*").alias("total"), F.count_if("is_new").alias("total_new"))
    )


def ecosystem_monthly_daos(proposals: DataFrame) -> DataFrame:
    """Per month: DAOs with a proposal created, and DAOs whose first one it was."""
    dao_months = proposals.select("dao_id", utc_month("created_at").alias("period_started")).distinct()
    return fill_gaps(_first_period_counts(dao_months, "dao_id"), [], "period_started", "month")


def ecosystem_monthly_proposals(proposals: DataFrame) -> DataFrame:
    """Per month: distinct proposals created, spam included; ``total_new`` is 0."""
    total = (
        proposals.select(utc_month("created_at").alias("period_started"), "proposal_id").distinct()
        .groupBy("period_started").agg(F.count("*").alias("total"))
    )
    joined = total.select("period_started", "total", F.lit(0).cast("long").alias("total_new"))
    return fill_gaps(joined, [], "period_started", "month")


def _first_votes_by_month(voter_first: DataFrame) -> DataFrame:
    return voter_first.groupBy(utc_month("first_vote_at").alias("period_started")).agg(
        F.count("*").alias("total_new")
    )


def ecosystem_monthly_voters(votes: DataFrame, dao_month: DataFrame | None = None,
                             voter_first: DataFrame | None = None, by_voter: DataFrame | None = None) -> DataFrame:
    """Per month: distinct voters anywhere, and voters whose first vote anywhere
    fell in it.  Uses merged rollups when given, else one scan of the votes."""
    if by_voter is not None:
        months = F.array_distinct("months.m")
        seen = by_voter.select(F.array_min(months).alias("first"), F.explode(months).alias("period_started"))
        counts = seen.groupBy("period_started").agg(F.count("*").alias("total"), F.count_if(F.col("period_started") == F.col("first")).alias("total_new"))
        return fill_gaps(counts, [], "period_started", "month")
    if dao_month is not None and voter_first is not None:
        total = (
            dao_month.select(F.col("month_start").alias("period_started"), "voter").distinct()
            .groupBy("period_started").agg(F.count("*").alias("total"))
        )
        return _monthly(total, _first_votes_by_month(voter_first))
    voter_months = votes.select("voter", utc_month("created_at").alias("period_started")).distinct()
    return fill_gaps(_first_period_counts(voter_months, "voter"), [], "period_started", "month")


def ecosystem_monthly_voters_approx(votes: DataFrame, sketches: DataFrame | None = None,
                                    voter_first: DataFrame | None = None) -> DataFrame:
    """As ``ecosystem_monthly_voters`` with ``total`` estimated from mergeable
    monthly HLL sketches; ``total_new`` stays exact.

    Without stored rollups this is one scan: distinct voter-months carry the
    first-month flag (a window over each voter's months), and one aggregation
    per month builds the sketch and counts the first-time voters."""
    if sketches is not None and voter_first is not None:
        total = rollups.sketch_estimates(sketches).select(F.col("month_start").alias("period_started"),
                                                          F.col("estimate").alias("total"))
        return _monthly(total, _first_votes_by_month(voter_first), cast="double")
    voter_months = votes.select("voter", utc_month("created_at").alias("period_started")).distinct()
    first = F.min("period_started").over(Window.partitionBy("voter"))
    counts = (
        voter_months.select("period_started", "voter", (F.col("period_started") == first).alias("is_new"))
        .groupBy("period_started")
        .agg(F.hll_sketch_agg("voter", rollups.SKETCH_LG_K).alias("sketch"), F.count_if("is_new").alias("n"))
        .select("period_started", F.hll_sketch_estimate("sketch").cast("double").alias("total"),
                F.col("n").cast("double").alias("total_new"))
    )
    return fill_gaps(counts, [], "period_started", "month")


def dao_categories(daos: DataFrame) -> DataFrame:
    """``dao_id, category``: the distinct categories of each DAO's latest
    change-log event (greatest ``event_time``, then greatest category list);
    a DAO whose latest event lists none has no rows."""
    latest = daos.groupBy("dao_id").agg(
        F.max_by("categories", F.struct("event_time", "categories")).alias("categories")
    )
    return latest.select("dao_id", F.explode(F.array_distinct("categories")).alias("category"))


def category_monthly_voters(votes: DataFrame, daos: DataFrame) -> DataFrame:
    """Per DAO category and UTC month: distinct voters across the category's
    DAOs, DAOs with a vote, and vote rows.  A DAO counts in each of its
    current categories; votes of DAOs without a category (none listed, or
    absent from the DAO log) form the null category, so no vote is lost.

    Votes are first reduced to (dao, month, voter) rows with their vote
    counts, combined map-side, so a hot DAO or voter is shrunk before the
    join with the small per-DAO category list; the category aggregation then
    spreads a large category over tasks by voter and by DAO."""
    dao_month_voter = votes.groupBy("dao_id", utc_month("created_at").alias("month_start"), "voter").agg(
        F.count("*").alias("votes")
    )
    tagged = dao_month_voter.join(dao_categories(daos), "dao_id", "left")
    return tagged.groupBy("category", "month_start").agg(
        F.count_distinct("voter").alias("voters"),
        F.count_distinct("dao_id").alias("active_daos"),
        F.sum("votes").alias("votes"),
    )


def app_monthly_usage(votes: DataFrame) -> DataFrame:
    """Per UTC month and voting client (``app``; the empty string when the
    client was not named): vote rows, distinct voters, distinct DAOs, and the
    client's share of the month's vote rows.

    The distinct counts group by (month, app, voter) and (month, app, dao)
    first, combining map-side, so the dominant client spreads over tasks by
    voter; the share is a window over the handful of client rows of each
    month."""
    counts = votes.groupBy(utc_month("created_at").alias("month_start"), "app").agg(
        F.count("*").alias("votes"),
        F.count_distinct("voter").alias("voters"),
        F.count_distinct("dao_id").alias("daos"),
    )
    month = Window.partitionBy("month_start")
    return counts.withColumn("vote_share", F.col("votes") / F.sum("votes").over(month))


# Equivalent SQL (DuckDB) for as_of 2026-09-20 12:00:00 UTC and 30-day periods.

VOTER_PERIOD_TOTALS_SQL = """
WITH v AS (SELECT voter, proposal_id, date_diff('day', CAST(created_at AT TIME ZONE 'UTC' AS DATE), DATE '2026-09-20') AS age
           FROM votes_raw WHERE created_at <= TIMESTAMPTZ '2026-09-20 00:00:00+00')
SELECT count(DISTINCT voter) FILTER (WHERE age BETWEEN 0 AND 30) AS voters,
       count(DISTINCT voter) FILTER (WHERE age BETWEEN 31 AND 60) AS voters_prev,
       count(DISTINCT struct_pack(voter, proposal_id)) FILTER (WHERE age BETWEEN 0 AND 30) AS votes,
       count(DISTINCT struct_pack(voter, proposal_id)) FILTER (WHERE age BETWEEN 31 AND 60) AS votes_prev
FROM v
"""

PROPOSAL_PERIOD_TOTALS_SQL = """
WITH p AS (SELECT dao_id, proposal_id,
                  date_diff('day', CAST(created_at AT TIME ZONE 'UTC' AS DATE), DATE '2026-09-20') AS age
           FROM proposals_raw)
SELECT count(DISTINCT dao_id) FILTER (WHERE age <= 30) AS daos,
       count(DISTINCT dao_id) FILTER (WHERE age BETWEEN 31 AND 60) AS daos_prev,
       count(DISTINCT proposal_id) FILTER (WHERE age <= 30) AS proposals,
       count(DISTINCT proposal_id) FILTER (WHERE age BETWEEN 31 AND 60) AS proposals_prev
FROM p
"""

ECOSYSTEM_TOTALS_SQL = """
WITH v AS (""" + VOTER_PERIOD_TOTALS_SQL + """), p AS (""" + PROPOSAL_PERIOD_TOTALS_SQL + """)
SELECT 'daos' AS metric, daos AS current_total, daos_prev AS previous_total FROM p
UNION ALL SELECT 'proposals', proposals, proposals_prev FROM p
UNION ALL SELECT 'voters', voters, voters_prev FROM v
UNION ALL SELECT 'votes', votes, votes_prev FROM v
"""

_MONTH_GRID_SQL = """
grid AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM tot)
SELECT m AS period_started, coalesce(tot.total, 0) AS total, coalesce(nw.total_new, 0) AS total_new
FROM grid LEFT JOIN tot USING (m) LEFT JOIN nw USING (m)
"""

ECOSYSTEM_MONTHLY_DAOS_SQL = """
WITH dm AS (SELECT DISTINCT dao_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m FROM proposals_raw),
tot AS (SELECT m, count(*) AS total FROM dm GROUP BY 1),
nw AS (SELECT m, count(*) AS total_new FROM (SELECT dao_id, min(m) AS m FROM dm GROUP BY 1) GROUP BY 1),
""" + _MONTH_GRID_SQL

ECOSYSTEM_MONTHLY_PROPOSALS_SQL = """
WITH tot AS (SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m,
                    count(DISTINCT proposal_id) AS total FROM proposals_raw GROUP BY 1),
nw AS (SELECT m, 0 AS total_new FROM tot WHERE false),
""" + _MONTH_GRID_SQL

ECOSYSTEM_MONTHLY_VOTERS_SQL = """
WITH tot AS (SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m,
                    count(DISTINCT voter) AS total FROM votes_raw GROUP BY 1),
nw AS (SELECT m, count(*) AS total_new FROM (
         SELECT voter, CAST(date_trunc('month', min(created_at) AT TIME ZONE 'UTC') AS DATE) AS m FROM votes_raw GROUP BY 1)
       GROUP BY 1),
""" + _MONTH_GRID_SQL

CATEGORY_MONTHLY_VOTERS_SQL = """
WITH cur AS (SELECT dao_id, categories,
                    row_number() OVER (PARTITION BY dao_id ORDER BY event_time DESC, categories DESC) AS rk
             FROM daos_raw),
cats AS (SELECT DISTINCT dao_id, unnest(categories) AS category FROM cur WHERE rk = 1),
v AS (SELECT dao_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month_start, voter
      FROM votes_raw)
SELECT c.category, v.month_start, count(DISTINCT v.voter) AS voters, count(DISTINCT v.dao_id) AS active_daos,
       count(*) AS votes
FROM v LEFT JOIN cats c USING (dao_id)
GROUP BY 1, 2
"""

APP_MONTHLY_USAGE_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, app, count(*) AS votes,
                  count(DISTINCT voter) AS voters, count(DISTINCT dao_id) AS daos
           FROM votes_raw GROUP BY 1, 2)
SELECT *, votes / sum(votes) OVER (PARTITION BY month_start) AS vote_share FROM c
"""
