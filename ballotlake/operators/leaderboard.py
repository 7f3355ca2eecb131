"""DAO leaderboard: whitelisted, priced DAOs ranked by the money value of the
average voting power per recently ended proposal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import (
    add_months,
    as_instant,
    created_since,
    interval_start,
    lit_instant,
    midnight,
    price_window_start,
    report_day,
)

TOP_FEATURE = "TOP"
CANCELED = "canceled"


def whitelisted_daos(whitelist: DataFrame, feature: str = TOP_FEATURE) -> DataFrame:
    """DAOs whose latest entry for ``feature`` is not disabled; the greatest
    (created_at, disabled) decides, so disabling wins a same-day tie."""
    latest = (
        whitelist.where(F.col("feature_type") == feature)
        .groupBy("dao_id")
        .agg(F.max_by("disabled", F.struct("created_at", "disabled")).alias("disabled"))
    )
    return latest.where(~F.col("disabled")).select("dao_id")


def dao_cohort(candidates: DataFrame, daos: DataFrame, as_of) -> DataFrame:
    """Label each candidate ``new`` when the DAO log has a ``dao_created`` event
    dated within three months before T, else ``other``."""
    since = add_months(report_day(as_of), -3)
    created = (
        daos.where((F.col("event_type") == "dao_created") & created_since(since))
        .select("dao_id").distinct().withColumn("is_new", F.lit(True))
    )
    return candidates.select("dao_id").distinct().join(created, "dao_id", "left").select(
        "dao_id", F.when(F.col("is_new"), "new").otherwise("other").alias("cohort")
    )


def token_price_change(prices: DataFrame, price_period: str = "1W", as_of=None) -> DataFrame:
    """First and last price of each DAO in ``[as_of - w, as_of]`` and the change in percent."""
    ts = as_instant(as_of)
    window = prices.where(
        (F.col("created_at") >= lit_instant(price_window_start(ts, price_period)))
        & (F.col("created_at") <= lit_instant(ts))
    )
    agg = window.groupBy("dao_id").agg(
        F.max("created_at").alias("last_tick_at"),
        F.max_by("price", F.struct("created_at", "price")).cast("double").alias("price"),
        F.min_by("price", F.struct("created_at", "price")).cast("double").alias("start_price"),
    )
    return agg.withColumn(
        "change_pct",
        F.when(F.col("start_price") == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * (F.col("price") - F.col("start_price")) / F.col("start_price")
        ),
    )


def ended_proposal_snapshots(proposals: DataFrame, interval: str = "1M", as_of=None) -> DataFrame:
    """Latest tallies of proposals whose voting ended in ``[T - interval, T]``.

    Events are filtered on ``end`` first; of the kept events of each proposal,
    the greatest (event_time, votes, scores_total, state, spam) wins."""
    day = report_day(as_of)
    lo = int(midnight(interval_start(day, interval)).timestamp())
    hi = int(midnight(day).timestamp())
    kept = proposals.where((F.col("end") >= lo) & (F.col("end") <= hi))
    latest = F.max_by(
        F.struct("scores_total", "votes", "spam", "state"),
        F.struct("event_time", "votes", "scores_total", "state", "spam"),
    )
    return kept.groupBy("dao_id", "proposal_id").agg(latest.alias("w")).select(
        "dao_id", "proposal_id",
        F.col("w.scores_total").cast("double").alias("vp"),
        F.col("w.votes").cast("long").alias("voters"),
        F.col("w.spam").alias("spam"),
        F.col("w.state").alias("state"),
    )


def top_daos(daos: DataFrame, proposals: DataFrame, prices: DataFrame, whitelist: DataFrame,
             category: str = "other", interval: str = "1M", price_period: str = "1W", as_of=None) -> DataFrame:
    """The leaderboard.

    DAOs: whitelisted for TOP, in the ``new`` cohort when ``category`` is
    ``new`` and in the rest otherwise, with a price tick in the price window
    that is at most a day old.  Proposals: their ended snapshots that are
    neither spam nor canceled.  ``voters`` sums the vote counters; ``avp_token``
    is total vp per proposal and ``avp_usd`` that times the price.  Ranked by
    ``avp_usd`` descending, then ``dao_id``.

    Proposals are narrowed to eligible DAOs before their snapshots are taken.
    The final ranking runs over one row per eligible DAO."""
    ts = as_instant(as_of)
    cohort = dao_cohort(whitelisted_daos(whitelist), daos, ts)
    wanted = "new" if category == "new" else "other"
    change = token_price_change(prices, price_period, ts).where(
        F.col("last_tick_at") >= lit_instant(ts - dt.timedelta(days=1))
    )
    eligible = cohort.where(F.col("cohort") == wanted).select("dao_id").join(change, "dao_id")
    snaps = (
        ended_proposal_snapshots(proposals.join(eligible, "dao_id", "left_semi"), interval, ts)
        .where(~F.col("spam") & (F.col("state") != CANCELED))
        .join(eligible.select("dao_id", "price", "change_pct"), "dao_id")
    )
    per_dao = snaps.groupBy("dao_id").agg(
        F.sum("voters").alias("voters"),
        F.count_distinct("proposal_id").alias("proposals"),
        F.sum("vp").alias("vp_sum"),
        F.max("price").alias("token_price"),
        F.max("change_pct").alias("price_change_pct"),
    )
    board = per_dao.select(
        "dao_id", "voters", "proposals",
        (F.col("vp_sum") / F.col("proposals")).alias("avp_token"),
        "token_price", "price_change_pct",
    ).withColumn("avp_usd", F.col("avp_token") * F.col("token_price"))
    # One row per eligible DAO (whitelisted, priced, fresh tick): bounded by the number of DAOs, never by
    # votes, so the global rank runs in one task.
    rank = F.row_number().over(Window.orderBy(F.col("avp_usd").desc(), F.col("dao_id").asc()))
    return board.select(
        rank.cast("int").alias("rank"), "dao_id", "voters", "proposals", "avp_token", "avp_usd",
        "token_price", "price_change_pct",
    )


# Equivalent SQL (DuckDB) for as_of 2026-09-20 12:00:00 UTC.

WHITELISTED_DAOS_SQL = """
SELECT dao_id FROM (
  SELECT dao_id, disabled, row_number() OVER (PARTITION BY dao_id ORDER BY created_at DESC, disabled DESC) AS rk
  FROM whitelist WHERE feature_type = 'TOP') WHERE rk = 1 AND NOT disabled
"""

DAO_COHORT_SQL = """
SELECT w.dao_id, CASE WHEN w.dao_id IN (SELECT dao_id FROM daos_raw WHERE event_type = 'dao_created'
                                        AND created_day >= DATE '2026-06-20') THEN 'new' ELSE 'other' END AS cohort
FROM (""" + WHITELISTED_DAOS_SQL + """) w
"""


def _price_change_sql(start: str) -> str:
    return f"""
SELECT dao_id, max(created_at) AS last_tick_at,
       CAST(arg_max(price, struct_pack(created_at, price)) AS DOUBLE) AS price,
       CAST(arg_min(price, struct_pack(created_at, price)) AS DOUBLE) AS start_price,
       CASE WHEN arg_min(price, struct_pack(created_at, price)) = 0 THEN 0.0
            ELSE 100.0 * (CAST(arg_max(price, struct_pack(created_at, price)) AS DOUBLE)
                          - CAST(arg_min(price, struct_pack(created_at, price)) AS DOUBLE))
                 / CAST(arg_min(price, struct_pack(created_at, price)) AS DOUBLE) END AS change_pct
FROM token_price
WHERE created_at >= TIMESTAMPTZ '{start}+00' AND created_at <= TIMESTAMPTZ '2026-09-20 12:00:00+00'
GROUP BY 1
"""


TOKEN_PRICE_CHANGE_SQL = _price_change_sql("2026-09-13 12:00:00")


def _snapshots_sql(start: str) -> str:
    return f"""
SELECT dao_id, proposal_id, CAST(scores_total AS DOUBLE) AS vp, CAST(votes AS BIGINT) AS voters, spam, state FROM (
  SELECT *, row_number() OVER (PARTITION BY dao_id, proposal_id
                               ORDER BY event_time DESC, votes DESC, scores_total DESC, state DESC, spam DESC) AS rk
  FROM proposals_raw
  WHERE "end" >= epoch(TIMESTAMPTZ '{start} 00:00:00+00') AND "end" <= epoch(TIMESTAMPTZ '2026-09-20 00:00:00+00'))
WHERE rk = 1
"""


ENDED_PROPOSAL_SNAPSHOTS_SQL = _snapshots_sql("2026-08-20")


def _top_daos_sql(cohort: str, price_start: str, snap_start: str) -> str:
    return f"""
WITH c AS ({DAO_COHORT_SQL}), pc AS ({_price_change_sql(price_start)}), s AS ({_snapshots_sql(snap_start)}),
el AS (SELECT pc.* FROM pc JOIN c USING (dao_id)
       WHERE c.cohort = '{cohort}' AND pc.last_tick_at >= TIMESTAMPTZ '2026-09-19 12:00:00+00'),
agg AS (SELECT dao_id, sum(voters) AS voters, count(DISTINCT proposal_id) AS proposals, sum(vp) AS vp_sum
        FROM s WHERE NOT spam AND state <> 'canceled' AND dao_id IN (SELECT dao_id FROM el) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY vp_sum / proposals * el.price DESC, dao_id) AS INTEGER) AS rank, dao_id,
       CAST(voters AS BIGINT) AS voters, proposals, vp_sum / proposals AS avp_token,
       vp_sum / proposals * el.price AS avp_usd, el.price AS token_price, el.change_pct AS price_change_pct
FROM agg JOIN el USING (dao_id)
"""


TOP_DAOS_SQL = _top_daos_sql("other", "2026-09-13 12:00:00", "2026-08-20")
TOP_NEW_DAOS_SQL = _top_daos_sql("new", "2026-09-19 12:00:00", "2025-09-20")
