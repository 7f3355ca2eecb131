"""Voting power in money: token prices, voter values and their histogram.

A voter's value is its mean vp in a DAO times the DAO's latest token price.
The price table has one row per priced DAO; adaptive execution broadcasts it
when its measured size is under the broadcast threshold and falls back to a
shuffle join otherwise, so no size is assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.daos import only_dao, with_zero_row
from ..functions.running import running
from ..functions.time import utc_month
from ..session import materialize
from .voters import voter_power


def latest_token_price(prices: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO, the price of its latest tick (highest price at a tie), widened
    to double; a named DAO without ticks gets price 0."""
    out = only_dao(prices, dao_id).groupBy("dao_id").agg(
        F.max_by(F.col("price"), F.struct("created_at", "price")).cast("double").alias("price")
    )
    return with_zero_row(out, dao_id, {"price": 0.0})


def of_priced_daos(votes: DataFrame, prices: DataFrame) -> DataFrame:
    """The votes of DAOs whose latest price is positive: the others need not be averaged for a histogram."""
    return votes.join(latest_token_price(prices).where("price > 0"), "dao_id", "left_semi")


def voter_values(votes: DataFrame, prices: DataFrame, months: int = 0, as_of=None,
                 dao_id: str | None = None) -> DataFrame:
    """Per (dao_id, voter): mean vp times the DAO's latest price; 0 without a price."""
    power = voter_power(votes, months, as_of, dao_id).select("dao_id", "voter", "vp_avg")
    return (
        power.join(latest_token_price(only_dao(prices, dao_id)), "dao_id", "left")
        .select("dao_id", "voter", (F.col("vp_avg") * F.coalesce("price", F.lit(0.0))).alias("value"))
    )


def _floor(x):
    """floor for doubles of any magnitude (``floor`` returns a saturating long)."""
    return x - F.pmod(x, F.lit(1.0))


def _binned(values: DataFrame, prices: DataFrame, min_balance: float, dao_id: str | None = None):
    """Values of priced DAOs with their bin, and the per-DAO bin layout.

    Over kept values (>= min_balance): base = max(smallest, 1), top = max(largest, 1),
    n = the largest integer with base x 2^(n-1) <= top.  Bin i has the exclusive
    upper bound floor(base x 2^(i+1)).  Bounds are base times exact powers of
    two.  A value's bin is found by testing the bounds around a logarithmic
    estimate, so the assignment itself is an exact comparison.

    The values of priced DAOs are checkpointed once: the layout, the binning
    and the totals all read them, and none goes back to the vote log."""
    from ..session import materialize

    priced = latest_token_price(only_dao(prices, dao_id)).where(F.col("price") > 0)
    vals = materialize(only_dao(values, dao_id).join(priced, "dao_id", "left_semi"))
    kept = F.col("value") >= F.lit(float(min_balance))
    layout = (
        vals.where(kept)
        .groupBy("dao_id")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .select(
            "dao_id",
            F.greatest("lo", F.lit(1.0)).alias("base"),
            F.greatest("hi", F.lit(1.0)).alias("top"),
        )
    )
    est = F.floor(F.log2(F.col("top") / F.col("base"))) + 1
    n = (
        est
        - F.when(F.col("base") * F.pow(F.lit(2.0), est - 1) > F.col("top"), 1).otherwise(0)
        + F.when(F.col("base") * F.pow(F.lit(2.0), est) <= F.col("top"), 1).otherwise(0)
    )
    layout = layout.withColumn("n", n.cast("int"))

    def bound(j):
        return _floor(F.col("base") * F.pow(F.lit(2.0), j))

    j0 = F.greatest(F.floor(F.log2(F.col("value") / F.col("base"))), F.lit(0)) + 1
    cands = [j0 - 1, j0, j0 + 1, j0 + 2]
    # the first j >= 1 with floor(base * 2^j) > value; candidates ascend, so test from the top down
    j = F.lit(None).cast("long")
    for c in reversed(cands):
        j = F.when((c >= 1) & (bound(c) > F.col("value")), c).otherwise(j)
    binned = (
        vals.where(kept)
        .join(layout, "dao_id")
        .withColumn("bin", (j - 1).cast("int"))
        .withColumn("bin", F.when(F.col("bin") < F.col("n"), F.col("bin")))
    )
    return vals, binned, layout, priced


def voter_value_histogram(values: DataFrame, prices: DataFrame, min_balance: float = 1.0,
                          dao_id: str | None = None) -> DataFrame:
    """Doubling-width histogram of voter values at or above ``min_balance`` per
    priced DAO; empty bins are emitted, values past the last bound are in no bin."""
    _, binned, layout, _ = _binned(values, prices, min_balance, dao_id)
    counts = binned.where(F.col("bin").isNotNull()).groupBy("dao_id", "bin").agg(
        F.count("*").alias("voters"), F.sum("value").alias("total_value")
    )
    bins = layout.select(
        "dao_id", "base", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("bin")
    ).select("dao_id", "bin", _floor(F.col("base") * F.pow(F.lit(2.0), F.col("bin") + 1)).alias("upper_bound"))
    return bins.join(counts, ["dao_id", "bin"], "left").select(
        "dao_id", "bin", "upper_bound",
        F.coalesce("voters", F.lit(0)).cast("long").alias("voters"),
        F.coalesce("total_value", F.lit(0.0)).alias("total_value"),
    )


def voter_value_summary(values: DataFrame, prices: DataFrame, min_balance: float = 1.0,
                        dao_id: str | None = None) -> DataFrame:
    """Per priced DAO: the price, all voters, the count and value below
    ``min_balance``, voters past the last bin, and cut plus binned value.  A
    named DAO with a positive price and no votes gets its price and zeros."""
    vals, binned, _, priced = _binned(values, prices, min_balance, dao_id)
    low = F.col("value") < F.lit(float(min_balance))
    base = vals.groupBy("dao_id").agg(
        F.count("*").alias("voters_total"),
        F.count_if(low).alias("voters_cut"),
        F.coalesce(F.sum(F.when(low, F.col("value"))), F.lit(0.0)).alias("value_cut"),
    )
    binned_totals = binned.groupBy("dao_id").agg(
        F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("value"))), F.lit(0.0)).alias("value_binned"),
        F.count_if(F.col("bin").isNull()).alias("voters_overflow"),
    )
    out = (
        base.join(priced, "dao_id")
        .join(binned_totals, "dao_id", "left")
        .select(
            "dao_id", "price", "voters_total", "voters_cut",
            (F.col("value_cut") + F.coalesce("value_binned", F.lit(0.0))).alias("value_total"),
            "value_cut",
            F.coalesce("voters_overflow", F.lit(0)).cast("long").alias("voters_overflow"),
        )
    )
    if dao_id is None:
        return out
    idle = priced.join(out.select("dao_id"), "dao_id", "left_anti").select(
        "dao_id", "price", *[F.lit(0).cast(out.schema[c].dataType).alias(c) for c in
                             ("voters_total", "voters_cut", "value_total", "value_cut", "voters_overflow")]
    )
    return out.unionByName(idle)


def voting_value_history(votes: DataFrame, prices: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO and month of its votes: their number, those with a price, and the voting power valued at the price when each vote was cast.

    That is the price of the DAO's latest tick up to the vote, however old; of several ticks at one instant the highest.
    Redelivered votes count once.  Votes and ticks of one instant are added up before their order matters, and the price is carried from day to
    day (``running``), so no task holds all votes of a DAO."""
    cast = only_dao(votes, dao_id).distinct().groupBy("dao_id", F.col("created_at").alias("at")).agg(F.count("*").alias("votes"), F.sum("vp").alias("vp"))
    ticks = only_dao(prices, dao_id).select("dao_id", F.col("created_at").alias("at"), F.col("price").cast("double").alias("tick"))
    instants = materialize(
        cast.unionByName(ticks, allowMissingColumns=True).groupBy("dao_id", "at")
        .agg(F.sum("votes").alias("votes"), F.sum("vp").alias("vp"), F.max("tick").alias("tick")))
    priced = running(instants, "dao_id", "at", "tick", "price").where("votes IS NOT NULL")
    return priced.groupBy("dao_id", utc_month("at").alias("month_start")).agg(
        F.sum("votes").alias("votes"), F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("votes"))), F.lit(0)).alias("priced_votes"),
        F.coalesce(F.sum(F.col("vp") * F.col("price")), F.lit(0.0)).alias("value"))


def strategy_power(votes: DataFrame, daos: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO and voting strategy, by its position from 1: the voting power it supplies, its share, its voters, and those who depend on it.

    ``sole_voters`` never have power from another strategy of the DAO.  Redelivered votes count once, and a null part of a
    vote's power is 0.  ``name`` comes from the DAO's latest event.  A voter's positions meet first, so that only a
    few numbers for each voter reach the DAO's own rows."""
    parts = only_dao(votes, dao_id).distinct().select("dao_id", "voter", F.posexplode("vp_by_strategy").alias("at", "part"))
    by_voter = parts.groupBy("dao_id", "voter", "at").agg(F.sum(F.coalesce("part", F.lit(0.0))).alias("power"), F.max(F.coalesce(F.col("part") > 0, F.lit(False))).alias("used"))
    used = F.count_if("used").over(Window.partitionBy("dao_id", "voter"))
    strategies = by_voter.withColumn("strategies", used).groupBy("dao_id", "at").agg(
        F.sum("power").alias("power"), F.count_if("used").alias("voters"), F.count_if(F.col("used") & (F.col("strategies") == 1)).alias("sole_voters"))
    latest = only_dao(daos, dao_id).groupBy("dao_id").agg(F.max(F.struct("event_time", "strategies"))["strategies"].alias("strategies"))
    names = latest.select("dao_id", F.posexplode(F.from_json("strategies", "array<struct<name:string>>")).alias("at", "strategy"))
    share = F.try_divide("power", F.sum("power").over(Window.partitionBy("dao_id")))
    return strategies.withColumn("share", share).join(names, ["dao_id", "at"], "left").select(
        "dao_id", (F.col("at") + 1).alias("position"), F.col("strategy.name").alias("name"), "power", "share", "voters", "sole_voters")


# Equivalent SQL (DuckDB): all-time values, min_balance 1.

LATEST_TOKEN_PRICE_SQL = """
SELECT dao_id, CAST(price AS DOUBLE) AS price FROM (
  SELECT dao_id, price, row_number() OVER (PARTITION BY dao_id ORDER BY created_at DESC, price DESC) AS rk
  FROM token_price) WHERE rk = 1
"""

VOTER_VALUES_SQL = """
WITH lp AS (""" + LATEST_TOKEN_PRICE_SQL + """)
SELECT dao_id, voter, avg(vp) * coalesce(max(lp.price), 0.0) AS value
FROM votes_raw LEFT JOIN lp USING (dao_id) GROUP BY dao_id, voter
"""

_BINS_SQL = """
WITH lp AS (""" + LATEST_TOKEN_PRICE_SQL + """),
vals AS (SELECT dao_id, voter, avg(vp) * max(lp.price) AS value
         FROM votes_raw JOIN lp USING (dao_id) WHERE lp.price > 0 GROUP BY dao_id, voter),
kept AS (SELECT * FROM vals WHERE value >= 1.0),
lay AS (SELECT dao_id, greatest(min(value), 1.0) AS base, greatest(max(value), 1.0) AS top FROM kept GROUP BY 1),
lay2 AS (SELECT dao_id, base, top, (SELECT max(k) FROM range(1, 1100) t(k) WHERE base * pow(2.0, k - 1) <= top) AS n
         FROM lay),
bins AS (SELECT dao_id, b AS bin, floor(base * pow(2.0, b + 1)) AS upper_bound
         FROM (SELECT dao_id, base, unnest(range(0, n)) AS b FROM lay2)),
assigned AS (SELECT k.dao_id, k.voter, k.value,
                    (SELECT min(bin) FROM bins WHERE bins.dao_id = k.dao_id AND bins.upper_bound > k.value) AS bin
             FROM kept k)
"""

VOTER_VALUE_HISTOGRAM_SQL = _BINS_SQL + """
SELECT dao_id, CAST(bin AS INTEGER) AS bin, upper_bound, count(a.voter) AS voters, coalesce(sum(a.value), 0.0) AS total_value
FROM bins LEFT JOIN assigned a USING (dao_id, bin) GROUP BY dao_id, bin, upper_bound
"""

VOTER_VALUE_SUMMARY_SQL = _BINS_SQL + """
SELECT v.dao_id, max(lp.price) AS price, count(*) AS voters_total, count(*) FILTER (WHERE v.value < 1.0) AS voters_cut,
       coalesce(sum(v.value) FILTER (WHERE v.value < 1.0), 0.0)
         + coalesce((SELECT sum(value) FROM assigned a WHERE a.dao_id = v.dao_id AND a.bin IS NOT NULL), 0.0)
         AS value_total,
       coalesce(sum(v.value) FILTER (WHERE v.value < 1.0), 0.0) AS value_cut,
       (SELECT count(*) FROM assigned a WHERE a.dao_id = v.dao_id AND a.bin IS NULL) AS voters_overflow
FROM vals v JOIN lp USING (dao_id) GROUP BY v.dao_id
"""

VOTING_VALUE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM votes_raw),
t AS (SELECT dao_id, created_at, max(CAST(price AS DOUBLE)) AS price FROM token_price GROUP BY ALL)
SELECT v.dao_id, CAST(date_trunc('month', v.created_at AT TIME ZONE 'UTC') AS DATE) AS month_start, count(*) AS votes,
       count(t.price) AS priced_votes, coalesce(sum(v.vp * t.price), 0.0) AS value
FROM v ASOF LEFT JOIN t ON v.dao_id = t.dao_id AND v.created_at >= t.created_at
GROUP BY ALL
"""

STRATEGY_POWER_SQL = """
WITH parts AS (
  SELECT dao_id, voter, unnest(vp_by_strategy) AS part, unnest(range(1, len(vp_by_strategy) + 1)) AS position
  FROM (SELECT DISTINCT * FROM votes_raw)),
used AS (SELECT dao_id, voter, position, sum(coalesce(part, 0)) AS power, coalesce(max(part), 0) > 0 AS used FROM parts GROUP BY ALL),
many AS (SELECT *, count_if(used) OVER (PARTITION BY dao_id, voter) AS strategies FROM used),
latest AS (SELECT dao_id, max({'t': event_time, 's': strategies}).s AS strategies FROM daos_raw GROUP BY dao_id),
sums AS (SELECT dao_id, position, sum(power) AS power, count_if(used) AS voters, count_if(used AND strategies = 1) AS sole_voters
  FROM many GROUP BY ALL)
SELECT dao_id, CAST(position AS INT) AS position, json_extract_string(strategies, '$[' || (position - 1) || '].name') AS name, power,
       power / nullif(sum(power) OVER (PARTITION BY dao_id), 0) AS share, CAST(voters AS BIGINT) AS voters, CAST(sole_voters AS BIGINT) AS sole_voters
FROM sums LEFT JOIN latest USING (dao_id)
"""
