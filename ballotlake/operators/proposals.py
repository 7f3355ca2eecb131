"""Per-DAO proposal analytics over the proposal change log.

The log holds many events per proposal; ``created_at`` is the proposal's
creation time on every event and ``event_time`` is the only version order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.daos import only_dao, with_zero_row
from ..functions.series import fill_gaps
from ..functions.time import add_months, lit_day, lit_instant, midnight, month_start, report_day, utc_day, utc_month

FINISHED_STATES = ("succeeded", "failed", "defeated")


def _new_proposals(proposals: DataFrame, period) -> DataFrame:
    """Distinct proposals per (dao_id, period) and those flagged spam on any of
    their events in that period.  The per-proposal step groups by
    (dao_id, period, proposal_id) so one DAO's proposals spread over tasks.
    Rows whose period is null (outside the report) leave one marker row per
    DAO with zero counts, so the DAO still gets its filled range."""
    return (
        proposals.groupBy("dao_id", period.alias("period_started"), "proposal_id")
        .agg(F.max(F.col("spam").cast("int")).alias("is_spam"))
        .groupBy("dao_id", "period_started")
        .agg(
            F.count("period_started").alias("proposals"),
            F.coalesce(F.sum(F.when(F.col("period_started").isNotNull(), F.col("is_spam"))), F.lit(0))
            .cast("long").alias("spam"),
        )
    )


def daily_new_proposals(proposals: DataFrame, as_of, dao_id: str | None = None) -> DataFrame:
    """Per DAO and creation day from ``T - 1 month`` (inclusive) through T, and
    later days with proposals: distinct proposals and spam proposals.  One scan
    of the log: older events only mark their DAO."""
    day = report_day(as_of)
    since = add_months(day, -1)
    period = F.when(F.col("created_at") >= lit_instant(midnight(since)), utc_day("created_at"))
    counts = _new_proposals(only_dao(proposals, dao_id), period)
    return fill_gaps(counts, ["dao_id"], "period_started", "day", since, day)


def monthly_new_proposals(proposals: DataFrame, months: int = 0, as_of=None, dao_id: str | None = None) -> DataFrame:
    """Per DAO and creation month: distinct and spam proposals.  ``months=0``
    spans each DAO's first through last month; ``months=N`` the N months ending
    with ``as_of``'s month, plus later months with proposals."""
    proposals = only_dao(proposals, dao_id)
    if not months:
        return fill_gaps(_new_proposals(proposals, utc_month("created_at")), ["dao_id"], "period_started", "month")
    hi = month_start(report_day(as_of))
    lo = add_months(hi, -(months - 1))
    period = F.when(F.col("created_at") >= lit_instant(midnight(lo)), utc_month("created_at"))
    return fill_gaps(_new_proposals(proposals, period), ["dao_id"], "period_started", "month", lo, hi)


def proposal_outcomes(proposals: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO: finished proposals and how many succeeded.

    Only events in a finished state are considered; of those, the one with the
    greatest (created_at, event_time, state) decides.  Events in other states
    never change an outcome.  Every DAO of the log gets a row."""
    kept = F.col("state").isin(*FINISHED_STATES)
    per_proposal = only_dao(proposals, dao_id).groupBy("dao_id", "proposal_id").agg(
        F.max_by(F.col("state"), F.when(kept, F.struct("created_at", "event_time", "state"))).alias("outcome"),
        F.max(kept.cast("int")).alias("finished"),
    )
    out = per_proposal.groupBy("dao_id").agg(
        F.count_if((F.col("finished") == 1) & (F.col("outcome") == "succeeded")).alias("succeeded"),
        F.count_if(F.col("finished") == 1).alias("finished"),
    )
    return with_zero_row(out, dao_id, {"succeeded": 0, "finished": 0})


#: Version order of a proposal's events: the greatest tuple is the current one.
VERSION_ORDER = ("event_time", "votes", "scores_total", "state", "spam")


def winning_event(proposals: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each proposal's current event, that of ``proposal_current_state``.  If several events tie, the greatest values count."""
    fields = F.struct(*columns)
    latest = F.max(F.struct(*VERSION_ORDER, fields.alias("fields")))
    return proposals.groupBy("dao_id", "proposal_id").agg(latest.alias("w")).select("dao_id", "proposal_id", *(F.col(f"w.fields.{c}").alias(c) for c in columns))


def proposal_current_state(proposals: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Fold the change log into one current row per (dao_id, proposal_id).

    The winning event has the greatest (event_time, votes, scores_total, state,
    spam); its fields are returned along with the number of events."""
    latest = F.max_by(
        F.struct("created_at", "start", "end", "state", "spam", "scores_total", "votes", "event_time"),
        F.struct(*VERSION_ORDER),
    )
    return (
        only_dao(proposals, dao_id).groupBy("dao_id", "proposal_id")
        .agg(latest.alias("w"), F.count("*").alias("events"))
        .select(
            "dao_id", "proposal_id", "w.created_at", "w.start", "w.end", "w.state", "w.spam",
            F.col("w.scores_total").cast("double").alias("scores_total"), "w.votes", "w.event_time", "events",
        )
    )


def proposal_history(proposals: DataFrame, dao_id: str | None = None) -> DataFrame:
    """The change log as periods in which a proposal's state and spam flag stay the same.

    A period lasts from ``valid_from`` to before ``valid_to``, which is null for the current one.  Of several events at one
    instant the greatest by ``VERSION_ORDER`` counts.  A state that comes back starts a new period."""
    key = ["dao_id", "proposal_id"]
    values = F.struct("state", "spam")
    in_order = Window.partitionBy(*key).orderBy("event_time")
    events = only_dao(proposals, dao_id).groupBy(*key, "event_time").agg(F.max(F.struct(*VERSION_ORDER[1:])).alias("w")).select(*key, "event_time", "w.state", "w.spam")
    changes = events.withColumn("_before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("_before")))
    return changes.select(*key, F.col("event_time").alias("valid_from"), F.lead("event_time").over(in_order).alias("valid_to"), "state", "spam")


def proposal_turnout(proposals: DataFrame, votes: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per proposal of the change log: its latest reported vote counter against
    the distinct voters actually delivered in the vote log, and the gap.

    A positive ``missing_voters`` means votes the counter knows of never
    reached the vote log; a negative one means the counter lags the votes.
    Both sides are one row per (dao_id, proposal_id) before they are joined."""
    current = proposal_current_state(proposals, dao_id).select("dao_id", "proposal_id", "state", "votes")
    delivered = only_dao(votes, dao_id).groupBy("dao_id", "proposal_id").agg(
        F.count_distinct("voter").alias("delivered_voters")
    )
    return current.join(delivered, ["dao_id", "proposal_id"], "left").select(
        "dao_id", "proposal_id", "state",
        F.col("votes").cast("long").alias("counted_voters"),
        F.coalesce("delivered_voters", F.lit(0)).alias("delivered_voters"),
        (F.col("votes").cast("long") - F.coalesce("delivered_voters", F.lit(0))).alias("missing_voters"),
    )


def late_votes(votes: DataFrame, proposals: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO: delivered vote rows, those whose proposal is in the change log,
    and those cast after that proposal's voting ended (its current ``end``).

    Each vote row is joined with its proposal's end; a proposal holding a large
    share of the votes is a skewed join key, which adaptive execution splits at
    run time.  ``late_share`` is late over matched votes, 0 when none match."""
    ends = proposal_current_state(proposals, dao_id).select(
        "dao_id", "proposal_id", F.timestamp_seconds("end").alias("ended_at")
    )
    tagged = only_dao(votes, dao_id).select("dao_id", "proposal_id", "created_at").join(
        ends, ["dao_id", "proposal_id"], "left"
    )
    return (
        tagged.groupBy("dao_id")
        .agg(
            F.count("*").alias("votes"),
            F.count("ended_at").alias("matched_votes"),
            F.count_if(F.col("created_at") > F.col("ended_at")).alias("late_votes"),
        )
        .withColumn(
            "late_share",
            F.when(F.col("matched_votes") > 0, F.col("late_votes") / F.col("matched_votes")).otherwise(F.lit(0.0)),
        )
    )


def vote_timing(votes: DataFrame, proposals: DataFrame, dao_id: str | None = None) -> DataFrame:
    """When each proposal's turnout arrives: one row per (dao_id, proposal_id)
    and UTC clock hour in which voters cast their first vote on it.

    ``voting_hour`` counts clock hours from the hour holding the proposal's
    voting start (negative before it); ``hours_to_end`` counts clock hours to
    the hour holding its end (0 is the final hour, negative is after the end).
    Both are null for a proposal missing from the change log, whose arrivals
    are still reported.  ``cumulative_voters`` and ``turnout_share`` are the
    running count and share of the proposal's distinct voters so far.  Votes
    without a voter or a time identify no arrival and are left out.

    Votes are reduced to one row per (proposal, voter), combined map-side, and
    then to one row per (proposal, hour) before the proposal windows are
    joined, so a proposal holding a large share of the votes reaches the join
    and the per-proposal window as a bounded number of hourly rows."""
    first = (
        only_dao(votes, dao_id)
        .where(F.col("voter").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("dao_id", "proposal_id", "voter")
        .agg(F.min("created_at").alias("first_vote"))
    )
    arrivals = first.groupBy(
        "dao_id", "proposal_id", F.date_trunc("hour", "first_vote").alias("hour_started")
    ).agg(F.count("*").alias("new_voters"))
    windows = proposal_current_state(proposals, dao_id).select(
        "dao_id", "proposal_id",
        F.date_trunc("hour", F.timestamp_seconds("start")).alias("start_hour"),
        F.date_trunc("hour", F.timestamp_seconds("end")).alias("end_hour"),
    )

    def hours_between(later: str, earlier: str):
        return ((F.unix_seconds(F.col(later)) - F.unix_seconds(F.col(earlier))) / 3600).cast("int")

    proposal = Window.partitionBy("dao_id", "proposal_id")
    so_far = proposal.orderBy("hour_started").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrivals.join(windows, ["dao_id", "proposal_id"], "left").select(
        "dao_id", "proposal_id", "hour_started",
        hours_between("hour_started", "start_hour").alias("voting_hour"),
        hours_between("end_hour", "hour_started").alias("hours_to_end"),
        "new_voters",
        F.sum("new_voters").over(so_far).alias("cumulative_voters"),
        (F.sum("new_voters").over(so_far) / F.sum("new_voters").over(proposal)).alias("turnout_share"),
    )


def quorum_attainment(proposals: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO: how its finished proposals met their quorum and how decisive
    the result was.

    Each proposal is folded to its current event (the greatest version, as in
    ``proposal_current_state``; events equal in that order and differing in
    quorum or scores are redelivered variants, and the greater quorum, then
    the greater scores, wins); it is finished when that event's state is
    succeeded, failed or defeated.  ``with_quorum`` counts finished proposals
    with a positive quorum and ``reached_quorum`` those whose ``scores_total``
    is at least the quorum; ``reached_share`` is their ratio, 0 when no
    finished proposal had a quorum.  ``avg_margin`` averages, over finished
    proposals with two or more choices and a positive total, the lead of the
    best choice over the runner-up as a share of the total; null when there
    is none.  Every DAO of the log gets a row.

    One scan of the log; both aggregations combine map-side, so a DAO with a
    large share of the proposals reaches its final task as one partial row
    per map task."""
    latest = F.max_by(
        F.struct("state", "quorum", "scores_total", "scores"), F.struct(*VERSION_ORDER, "quorum", "scores")
    )
    current = (
        only_dao(proposals, dao_id).groupBy("dao_id", "proposal_id").agg(latest.alias("w"))
        .select("dao_id", "w.state", F.col("w.quorum").cast("double").alias("quorum"),
                F.col("w.scores_total").cast("double").alias("total"),
                F.sort_array(F.col("w.scores").cast("array<double>"), asc=False).alias("ranked"))
    )
    finished = F.col("state").isin(*FINISHED_STATES)
    has_quorum = finished & (F.col("quorum") > 0)
    contested = finished & (F.size("ranked") >= 2) & (F.col("total") > 0)
    margin = (F.get("ranked", 0) - F.get("ranked", 1)) / F.col("total")
    out = current.groupBy("dao_id").agg(
        F.count_if(finished).alias("finished"),
        F.count_if(has_quorum).alias("with_quorum"),
        F.count_if(has_quorum & (F.col("total") >= F.col("quorum"))).alias("reached_quorum"),
        F.avg(F.when(contested, margin)).alias("avg_margin"),
    )
    out = out.select(
        "dao_id", "finished", "with_quorum", "reached_quorum",
        F.when(F.col("with_quorum") > 0, F.col("reached_quorum") / F.col("with_quorum"))
        .otherwise(F.lit(0.0)).alias("reached_share"),
        "avg_margin",
    )
    return with_zero_row(out, dao_id, {"finished": 0, "with_quorum": 0, "reached_quorum": 0, "reached_share": 0.0,
                                       "avg_margin": None})


def proposal_participation(proposals: DataFrame, votes: DataFrame, months: int = 3,
                           dao_id: str | None = None) -> DataFrame:
    """Per proposal of the change log: its distinct voters against the DAO's
    active base, the distinct voters of the DAO in the ``months`` calendar
    months before the UTC month of the proposal's voting start.

    ``turnout_rate`` is voters over base, null when the base is empty; it can
    exceed 1 when first-time voters join.  The voting start is that of the
    proposal's current event.  The base is built from one row per (dao,
    month, voter), each repeated for the ``months`` months it counts towards
    (a fixed fan-out, not a join), deduplicated and counted with map-side
    combining; proposals meet it on (dao, month) only.  The vote log is read
    twice, for (dao, proposal, voter) and for (dao, time, voter), which costs
    less than writing and re-reading a vote-sized intermediate."""
    if months < 1:
        raise ValueError("months must be at least 1")
    rows = only_dao(votes, dao_id)
    voters = rows.groupBy("dao_id", "proposal_id").agg(F.count_distinct("voter").alias("voters"))
    dao_month = rows.select("dao_id", utc_month("created_at").alias("m"), "voter").distinct()
    later = F.array(*[F.add_months("m", k) for k in range(1, months + 1)])
    base = (
        dao_month.select("dao_id", "voter", F.explode(later).alias("start_month")).distinct()
        .groupBy("dao_id", "start_month").agg(F.count("*").alias("active_base"))
    )
    current = proposal_current_state(proposals, dao_id).select(
        "dao_id", "proposal_id", utc_month(F.timestamp_seconds("start")).alias("start_month")
    )
    out = current.join(voters, ["dao_id", "proposal_id"], "left").join(base, ["dao_id", "start_month"], "left")
    n, b = F.coalesce("voters", F.lit(0)), F.coalesce("active_base", F.lit(0))
    return out.select(
        "dao_id", "proposal_id", "start_month", n.alias("voters"), b.alias("active_base"),
        F.when(b > 0, n / b).alias("turnout_rate"),
    )


def proposal_schedule(proposals: DataFrame, votes: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO, how its proposals are scheduled, from each proposal's current
    event: proposals, the mean hours from creation to voting start, the mean
    length of the voting window in hours, and, over proposals with votes, the
    mean hours from voting start to the first vote (negative when votes
    arrive before the announced start).  Every DAO of the change log gets a
    row; means over no proposals are null.

    Votes are reduced to one first-vote time per (dao, proposal), combined
    map-side, before they meet the proposals."""
    current = proposal_current_state(proposals, dao_id).select("dao_id", "proposal_id", "created_at", "start", "end")
    first = only_dao(votes, dao_id).groupBy("dao_id", "proposal_id").agg(F.min("created_at").alias("first_vote"))

    def seconds(ts: str):
        return F.unix_micros(F.col(ts)) / 1e6

    out = current.join(first, ["dao_id", "proposal_id"], "left").groupBy("dao_id").agg(
        F.count("*").alias("proposals"),
        F.avg((F.col("start") - seconds("created_at")) / 3600).alias("avg_lead_hours"),
        F.avg((F.col("end") - F.col("start")) / 3600).alias("avg_voting_hours"),
        F.avg((seconds("first_vote") - F.col("start")) / 3600).alias("avg_first_vote_hours"),
    )
    return with_zero_row(out, dao_id, {"proposals": 0})


# Equivalent SQL (DuckDB) for the standard parameters: as_of 2026-09-20 12:00:00 UTC.

DAILY_NEW_PROPOSALS_SQL = """
WITH p AS (SELECT dao_id, proposal_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, spam FROM proposals_raw),
daos AS (SELECT DISTINCT dao_id FROM p),
c AS (SELECT dao_id, d, count(*) AS proposals, count(*) FILTER (WHERE s) AS spam
      FROM (SELECT dao_id, d, proposal_id, bool_or(spam) AS s FROM p WHERE d >= DATE '2026-08-20' GROUP BY 1, 2, 3)
      GROUP BY 1, 2),
grid AS (SELECT dao_id, CAST(unnest(generate_series(DATE '2026-08-20', DATE '2026-09-20', INTERVAL 1 DAY)) AS DATE) AS d
         FROM daos UNION SELECT dao_id, d FROM c)
SELECT dao_id, d AS period_started, coalesce(proposals, 0) AS proposals, coalesce(spam, 0) AS spam
FROM grid LEFT JOIN c USING (dao_id, d)
"""

MONTHLY_NEW_PROPOSALS_SQL = """
WITH p AS (SELECT dao_id, proposal_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m, spam
           FROM proposals_raw),
c AS (SELECT dao_id, m, count(*) AS proposals, count(*) FILTER (WHERE s) AS spam
      FROM (SELECT dao_id, m, proposal_id, bool_or(spam) AS s FROM p GROUP BY 1, 2, 3) GROUP BY 1, 2),
span AS (SELECT dao_id, min(m) AS lo, max(m) AS hi FROM c GROUP BY 1),
grid AS (SELECT dao_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT dao_id, m AS period_started, coalesce(proposals, 0) AS proposals, coalesce(spam, 0) AS spam
FROM grid LEFT JOIN c USING (dao_id, m)
"""

MONTHLY_NEW_PROPOSALS_WINDOW_SQL = """
WITH p AS (SELECT dao_id, proposal_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m, spam
           FROM proposals_raw),
daos AS (SELECT DISTINCT dao_id FROM p),
c AS (SELECT dao_id, m, count(*) AS proposals, count(*) FILTER (WHERE s) AS spam
      FROM (SELECT dao_id, m, proposal_id, bool_or(spam) AS s FROM p WHERE m >= DATE '2026-04-01' GROUP BY 1, 2, 3)
      GROUP BY 1, 2),
grid AS (SELECT dao_id, CAST(unnest(generate_series(DATE '2026-04-01', DATE '2026-09-01', INTERVAL 1 MONTH)) AS DATE) AS m
         FROM daos UNION SELECT dao_id, m FROM c)
SELECT dao_id, m AS period_started, coalesce(proposals, 0) AS proposals, coalesce(spam, 0) AS spam
FROM grid LEFT JOIN c USING (dao_id, m)
"""

PROPOSAL_OUTCOMES_SQL = """
WITH k AS (SELECT dao_id, proposal_id, state,
                  row_number() OVER (PARTITION BY dao_id, proposal_id
                                     ORDER BY created_at DESC, event_time DESC, state DESC) AS rk
           FROM proposals_raw WHERE state IN ('succeeded', 'failed', 'defeated')),
daos AS (SELECT DISTINCT dao_id FROM proposals_raw)
SELECT dao_id, count(*) FILTER (WHERE state = 'succeeded') AS succeeded, count(state) AS finished
FROM daos LEFT JOIN (SELECT * FROM k WHERE rk = 1) USING (dao_id) GROUP BY 1
"""

PROPOSAL_CURRENT_STATE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY dao_id, proposal_id
                                        ORDER BY event_time DESC, votes DESC, scores_total DESC, state DESC,
                                                 spam DESC) AS rk,
                  count(*) OVER (PARTITION BY dao_id, proposal_id) AS events
           FROM proposals_raw)
SELECT dao_id, proposal_id, created_at, start, "end", state, spam, CAST(scores_total AS DOUBLE) AS scores_total,
       votes, event_time, events
FROM r WHERE rk = 1
"""

PROPOSAL_TURNOUT_SQL = """
WITH c AS (""" + PROPOSAL_CURRENT_STATE_SQL + """),
d AS (SELECT dao_id, proposal_id, count(DISTINCT voter) AS n FROM votes_raw GROUP BY 1, 2)
SELECT dao_id, proposal_id, state, CAST(votes AS BIGINT) AS counted_voters, coalesce(d.n, 0) AS delivered_voters,
       CAST(votes AS BIGINT) - coalesce(d.n, 0) AS missing_voters
FROM c LEFT JOIN d USING (dao_id, proposal_id)
"""

LATE_VOTES_SQL = """
WITH c AS (""" + PROPOSAL_CURRENT_STATE_SQL + """),
t AS (SELECT v.dao_id, v.created_at, to_timestamp(c."end") AS ended_at
      FROM votes_raw v LEFT JOIN c ON v.dao_id = c.dao_id AND v.proposal_id = c.proposal_id)
SELECT dao_id, count(*) AS votes, count(ended_at) AS matched_votes,
       count(*) FILTER (WHERE created_at > ended_at) AS late_votes,
       CASE WHEN count(ended_at) > 0 THEN (count(*) FILTER (WHERE created_at > ended_at)) / count(ended_at)
            ELSE 0.0 END AS late_share
FROM t GROUP BY 1
"""

VOTE_TIMING_SQL = """
WITH c AS (""" + PROPOSAL_CURRENT_STATE_SQL + """),
f AS (SELECT dao_id, proposal_id, voter, min(created_at) AS first_vote FROM votes_raw
      WHERE voter IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2, 3),
a AS (SELECT dao_id, proposal_id, date_trunc('hour', first_vote) AS hour_started, count(*) AS new_voters
      FROM f GROUP BY 1, 2, 3),
j AS (SELECT a.*, date_trunc('hour', to_timestamp(c.start)) AS start_hour,
             date_trunc('hour', to_timestamp(c."end")) AS end_hour
      FROM a LEFT JOIN c USING (dao_id, proposal_id))
SELECT dao_id, proposal_id, hour_started,
       CAST((epoch(hour_started) - epoch(start_hour)) / 3600 AS INTEGER) AS voting_hour,
       CAST((epoch(end_hour) - epoch(hour_started)) / 3600 AS INTEGER) AS hours_to_end,
       new_voters,
       sum(new_voters) OVER (PARTITION BY dao_id, proposal_id ORDER BY hour_started) AS cumulative_voters,
       sum(new_voters) OVER (PARTITION BY dao_id, proposal_id ORDER BY hour_started)
         / sum(new_voters) OVER (PARTITION BY dao_id, proposal_id) AS turnout_share
FROM j
"""

QUORUM_ATTAINMENT_SQL = """
WITH r AS (SELECT dao_id, proposal_id, state, CAST(quorum AS DOUBLE) AS quorum, CAST(scores_total AS DOUBLE) AS total,
                  list_sort(CAST(scores AS DOUBLE[]), 'DESC') AS ranked,
                  row_number() OVER (PARTITION BY dao_id, proposal_id
                                     ORDER BY event_time DESC, votes DESC, scores_total DESC, state DESC,
                                              spam DESC, quorum DESC, scores DESC) AS rk
           FROM proposals_raw),
c AS (SELECT *, state IN ('succeeded', 'failed', 'defeated') AS fin FROM r WHERE rk = 1),
a AS (SELECT dao_id, count(*) FILTER (WHERE fin) AS finished,
             count(*) FILTER (WHERE fin AND quorum > 0) AS with_quorum,
             count(*) FILTER (WHERE fin AND quorum > 0 AND total >= quorum) AS reached_quorum,
             avg(CASE WHEN fin AND len(ranked) >= 2 AND total > 0 THEN (ranked[1] - ranked[2]) / total END)
               AS avg_margin
      FROM c GROUP BY 1)
SELECT dao_id, finished, with_quorum, reached_quorum,
       CASE WHEN with_quorum > 0 THEN reached_quorum / with_quorum ELSE 0.0 END AS reached_share, avg_margin
FROM a
"""

PROPOSAL_PARTICIPATION_SQL = """
WITH c AS (""" + PROPOSAL_CURRENT_STATE_SQL + """),
pv AS (SELECT dao_id, proposal_id, count(DISTINCT voter) AS n FROM votes_raw GROUP BY 1, 2),
dm AS (SELECT DISTINCT dao_id, CAST(date_trunc('month', created_at) AS DATE) AS m, voter FROM votes_raw),
base AS (SELECT dao_id, CAST(m + to_months(k) AS DATE) AS start_month, count(DISTINCT voter) AS b
         FROM dm, (VALUES (1), (2), (3)) AS t(k) GROUP BY 1, 2),
p AS (SELECT dao_id, proposal_id, CAST(date_trunc('month', to_timestamp(start)) AS DATE) AS start_month FROM c)
SELECT p.dao_id, p.proposal_id, p.start_month, coalesce(pv.n, 0) AS voters, coalesce(base.b, 0) AS active_base,
       CASE WHEN coalesce(base.b, 0) > 0 THEN coalesce(pv.n, 0) / base.b END AS turnout_rate
FROM p LEFT JOIN pv USING (dao_id, proposal_id) LEFT JOIN base USING (dao_id, start_month)
"""

PROPOSAL_SCHEDULE_SQL = """
WITH c AS (""" + PROPOSAL_CURRENT_STATE_SQL + """),
f AS (SELECT dao_id, proposal_id, min(created_at) AS first_vote FROM votes_raw GROUP BY 1, 2)
SELECT c.dao_id, count(*) AS proposals,
       avg((c.start - epoch_us(c.created_at) / 1e6) / 3600) AS avg_lead_hours,
       avg((c."end" - c.start) / 3600) AS avg_voting_hours,
       avg((epoch_us(f.first_vote) / 1e6 - c.start) / 3600) AS avg_first_vote_hours
FROM c LEFT JOIN f USING (dao_id, proposal_id) GROUP BY 1
"""

PROPOSAL_HISTORY_SQL = """
WITH e AS (
  SELECT dao_id, proposal_id, event_time, max({'a': votes, 'b': scores_total, 'state': state, 'spam': spam}) AS w FROM proposals_raw GROUP BY ALL),
c AS (
  SELECT dao_id, proposal_id, event_time, w.state AS state, w.spam AS spam, lag(w) OVER p AS b, row_number() OVER p AS n
  FROM e WINDOW p AS (PARTITION BY dao_id, proposal_id ORDER BY event_time))
SELECT dao_id, proposal_id, event_time AS valid_from, lead(event_time) OVER (PARTITION BY dao_id, proposal_id ORDER BY event_time) AS valid_to, state, spam
FROM c WHERE n = 1 OR state IS DISTINCT FROM b.state OR spam IS DISTINCT FROM b.spam
"""
