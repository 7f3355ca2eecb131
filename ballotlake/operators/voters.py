"""Per-DAO voter analytics: active and new voters, participation bands,
exclusive voters, DAO overlap and voting-power rankings.

Every operator answers for all DAOs at once and returns ``dao_id`` first.
Voter-level work is grouped by (dao_id, voter) before anything is grouped by
DAO alone, so a DAO holding a large share of the votes is spread over many
tasks and only small partial aggregates meet per DAO.  Aggregations keep
Spark's map-side combine (no raw repartitioning), so a single voter or pair
holding a large share of the rows is reduced before it is shuffled."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.daos import only_dao, with_zero_row
from ..functions.ranking import top_k_per_group
from ..functions.series import fill_gaps
from ..functions.time import add_months, lit_day, lit_instant, midnight, month_start, report_day, utc_day, utc_month
from . import rollups

ONE_DAY = dt.timedelta(days=1)

def daily_active_voters(votes: DataFrame, as_of, dao_start: DataFrame | None = None,
                        dao_id: str | None = None) -> DataFrame:
    """Per DAO and UTC day: distinct voters and first-time voters in the DAO.

    Days after ``S = T - 1 month`` count; the series is zero-filled from S
    through T, so day S is always 0, and later days with votes are kept.
    First votes come from the whole history.

    One scan: each voter's days after S and its older history (as one row)
    are aggregated (combined map-side, so a voter with a huge share of the
    votes is reduced before any shuffle), and a window over the voter's own
    day rows finds its first vote."""
    day = report_day(as_of)
    since = add_months(day, -1)
    cut = lit_instant(midnight(since) + ONE_DAY)
    votes = only_dao(votes, dao_id)
    if dao_start is not None:
        return _daily_from_rollup(votes, only_dao(dao_start, dao_id), day, since, cut)
    recent_day = F.when(F.col("created_at") >= cut, utc_day("created_at"))
    per_day = (
        votes.select("dao_id", "voter", "created_at", recent_day.alias("d"))
        .groupBy("dao_id", "voter", "d")
        .agg(F.min("created_at").alias("first_at"))
    )
    first_day = utc_day(F.min("first_at").over(Window.partitionBy("dao_id", "voter")))
    counts = (
        per_day.select("dao_id", "d", (F.col("d") == first_day).alias("is_new"))
        .groupBy("dao_id", F.col("d").alias("period_started"))
        .agg(
            F.count("d").alias("active_voters"),
            F.count_if(F.col("is_new")).alias("new_voters"),
        )
    )
    return fill_gaps(counts, ["dao_id"], "period_started", "day", since, day)


def _daily_from_rollup(votes, dao_start, day, since, cut):
    active = (
        votes.where(F.col("created_at") >= cut)
        .groupBy("dao_id", utc_day("created_at").alias("period_started"))
        .agg(F.count_distinct("voter").alias("active_voters"))
    )
    new = (
        dao_start.groupBy("dao_id", "voter").agg(F.min("first_vote_at").alias("first_vote_at"))
        .select("dao_id", F.when(F.col("first_vote_at") >= cut, utc_day("first_vote_at")).alias("period_started"))
        .groupBy("dao_id", "period_started").agg(F.count("period_started").alias("new_voters"))
    )
    joined = active.join(new, ["dao_id", "period_started"], "full").fillna(0, ["active_voters", "new_voters"])
    return fill_gaps(joined, ["dao_id"], "period_started", "day", since, day)


def daily_active_voters_approx(votes: DataFrame, as_of, dao_id: str | None = None) -> DataFrame:
    """Per DAO and UTC day, estimated distinct voters (an HLL sketch, which is
    exact for small days), counting days after ``T - 1 month``; zero-filled from
    that day through T, later days with votes kept."""
    day = report_day(as_of)
    since = add_months(day, -1)
    cut = lit_instant(midnight(since) + ONE_DAY)
    d = F.when(F.col("created_at") >= cut, utc_day("created_at"))
    active = (
        only_dao(votes, dao_id).select("dao_id", d.alias("d"), "voter")
        .groupBy("dao_id", "d")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("voter", rollups.SKETCH_LG_K)).alias("n"))
        .select("dao_id", F.col("d").alias("period_started"),
                F.when(F.col("d").isNotNull(), F.col("n")).otherwise(0).cast("double").alias("active_voters"))
    )
    return fill_gaps(active, ["dao_id"], "period_started", "day", since, day)


def monthly_active_voters(
    votes: DataFrame,
    months: int = 0,
    as_of=None,
    dao_month: DataFrame | None = None,
    dao_start: DataFrame | None = None,
    dao_id: str | None = None,
    by_voter: DataFrame | None = None,
) -> DataFrame:
    """Per DAO and calendar month: distinct voters and voters whose first vote
    in the DAO fell in that month.

    ``months=0`` spans each DAO's first through last active month.  ``months=N``
    gives the N calendar months ending with ``as_of``'s month (plus later months
    with votes); earlier months give no row.  Reads the merged rollups when
    given; otherwise one scan of the votes: distinct voter-months (combined
    map-side), a window over each voter's months for its first one, then a
    count per DAO and month."""
    lo = add_months(month_start(report_day(as_of)), -(months - 1)) if months else None
    votes = only_dao(votes, dao_id)
    if by_voter is not None:
        tagged = by_voter.select(F.inline("months"))
    elif dao_month is not None and dao_start is not None:
        dao_month, dao_start = only_dao(dao_month, dao_id), only_dao(dao_start, dao_id)
        vm = dao_month.select("dao_id", "voter", F.col("month_start").alias("m")).distinct()
        first = dao_start.groupBy("dao_id", "voter").agg(utc_month(F.min("first_vote_at")).alias("first_m"))
        tagged = vm.join(first, ["dao_id", "voter"], "left")
    else:
        vm = votes.select("dao_id", "voter", utc_month("created_at").alias("m")).distinct()
        tagged = vm.withColumn("first_m", F.min("m").over(Window.partitionBy("dao_id", "voter")))
    period = F.col("m") if lo is None else F.when(F.col("m") >= lit_day(lo), F.col("m"))
    counts = (
        tagged.select("dao_id", period.alias("period_started"), (F.col("m") == F.col("first_m")).alias("is_new"))
        .groupBy("dao_id", "period_started")
        .agg(F.count("period_started").alias("active_voters"),
             F.count_if(F.col("is_new") & F.col("period_started").isNotNull()).alias("new_voters"))
    )
    if lo is None:
        return fill_gaps(counts, ["dao_id"], "period_started", "month")
    return fill_gaps(counts, ["dao_id"], "period_started", "month", lo, month_start(report_day(as_of)))


def voter_proposal_counts(votes: DataFrame) -> DataFrame:
    """Per (dao_id, voter): the number of distinct proposals voted on."""
    return votes.groupBy("dao_id", "voter").agg(F.count_distinct("proposal_id").alias("n"))


#: Participation bands: (bucket, label, smallest proposal count of the band).
BUCKETS = ((1, "1", 1), (2, "2", 2), (3, "3-4", 3), (4, "5-7", 5), (5, "8-12", 8), (6, "13+", 13))


def _bucket_of(n):
    expr = F.lit(1)
    for bucket, _, lower in BUCKETS[1:]:
        expr = F.when(n >= lower, F.lit(bucket)).otherwise(expr)
    return expr


def _bucket_label(bucket):
    expr = F.lit(None).cast("string")
    for b, label, _ in BUCKETS:
        expr = F.when(bucket == b, F.lit(label)).otherwise(expr)
    return expr


def voter_buckets(votes: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Voters per participation band; bands from the DAO's lowest occupied one
    through 6, empty bands 0."""
    counts = (
        voter_proposal_counts(only_dao(votes, dao_id))
        .groupBy("dao_id", _bucket_of(F.col("n")).cast("int").alias("bucket"))
        .agg(F.count("*").alias("voters"))
    )
    filled = fill_gaps(counts, ["dao_id"], "bucket", "int", stop=6)
    return filled.select("dao_id", "bucket", _bucket_label(F.col("bucket")).alias("label"), "voters")


def vote_frequency(votes: DataFrame, dao_id: str | None = None) -> DataFrame:
    """How many voters voted on exactly n distinct proposals, per n that occurs."""
    return (
        voter_proposal_counts(only_dao(votes, dao_id))
        .groupBy("dao_id", F.col("n").cast("long").alias("proposals_voted"))
        .agg(F.count("*").alias("voters"))
    )


def voter_buckets_cumulative(votes: DataFrame, thresholds: Sequence[int] = (1, 2, 5, 10),
                             dao_id: str | None = None) -> DataFrame:
    """For each threshold t, voters with at least t distinct proposals.

    Thresholds must be strictly ascending; the label is t, with ``+`` after the
    last.  Counts are the true "at least" counts."""
    ts = [int(t) for t in thresholds]
    if any(b <= a for a, b in zip(ts, ts[1:])):
        raise ValueError(f"thresholds must be strictly ascending: {ts}")
    if not ts:
        return votes.sparkSession.createDataFrame([], "dao_id string, threshold int, label string, voters bigint")
    per_dao = voter_proposal_counts(only_dao(votes, dao_id)).groupBy("dao_id").agg(
        *[F.count_if(F.col("n") >= t).alias(f"t{i}") for i, t in enumerate(ts)]
    )
    per_dao = with_zero_row(per_dao, dao_id, {f"t{i}": 0 for i in range(len(ts))})
    rows = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.lit(f"{t}+" if i == len(ts) - 1 else str(t)).alias("label"),
                 F.col(f"t{i}").alias("voters"))
        for i, t in enumerate(ts)
    ])
    return per_dao.select("dao_id", F.inline(rows))


def voter_dao_edges(votes: DataFrame, dao_start: DataFrame | None = None, dao_id: str | None = None) -> DataFrame:
    """Distinct (dao_id, voter) edges with each voter's number of DAOs, ``daos``.

    The degree is a window over the voter's own edges, so it needs no join;
    a voter's window holds at most one row per DAO.  For one DAO, only the
    edges of that DAO's voters are kept (a semi join), since their other DAOs
    still matter."""
    src = dao_start if dao_start is not None else votes
    edges = src.select("dao_id", "voter").distinct()
    if dao_id is not None:
        edges = edges.join(only_dao(edges, dao_id).select("voter"), "voter", "left_semi")
    return edges.withColumn("daos", F.count("*").over(Window.partitionBy("voter")))


def exclusive_voters(votes: DataFrame, dao_start: DataFrame | None = None, dao_id: str | None = None,
                     by_voter: DataFrame | None = None) -> DataFrame:
    """Per DAO: voters with no vote under any other dao_id, and all its voters.
    A named DAO without votes gives one row of zeros."""
    if by_voter is not None:
        edges = by_voter.select(F.explode("daos").alias("dao_id"), F.size("daos").alias("daos"))
    else:
        edges = voter_dao_edges(votes, dao_start, dao_id)
    out = only_dao(edges, dao_id).groupBy("dao_id").agg(
        F.count_if(F.col("daos") == 1).alias("exclusive"), F.count("*").alias("total")
    )
    return with_zero_row(out, dao_id, {"exclusive": 0, "total": 0})


#: DAOs of a voter that one task pairs with those of one DAO.
DAOS_PER_TASK = 64
#: Pairs of DAOs that one task has counters for, and votes in such pairs that it adds at once.
PAIRS_PER_TASK = 16_000_000
_PAIRS_AT_ONCE = 2_000_000


def numbered_daos(edges: DataFrame) -> DataFrame:
    """Per DAO its number of ``voters`` and its place ``dao`` in the order of ``dao_id``, from 0; stored, as numbers take far less room than ids."""
    from ..session import materialize

    part = F.shiftright("id", 33)  # the upper bits of these ids are the number of the partition
    sizes = edges.groupBy("dao_id").agg(F.count("*").alias("voters")).orderBy("dao_id").withColumn("id", F.monotonically_increasing_id())
    stored = materialize(sizes.withColumn("part", part))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return materialize(stored.join(F.broadcast(starts), "part").select(
        "dao_id", "voters", (F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)).cast("int").alias("dao")))


def _add_pairs(counters: np.ndarray, own: pa.ListArray, others: pa.ListArray) -> None:
    """Add 1 to the counter of each row in ``own`` and column in ``others``, for every two lists."""
    rows, columns = (x.flatten().to_numpy().astype(np.int64) for x in (own, others))
    size, taken = (x.value_lengths().to_numpy().astype(np.int64) for x in (others, own))
    pairs, start = np.repeat(size, taken), np.repeat(np.cumsum(size) - size, taken)
    part = np.cumsum(pairs) // _PAIRS_AT_ONCE
    for some in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(part)) + 1):
        n = pairs[some]
        at = np.arange(n.sum()) + np.repeat(start[some] - (np.cumsum(n) - n), n)
        np.add.at(counters.reshape(-1), np.repeat(rows[some] * counters.shape[1], n) + columns[at], 1)


def _most_shared(count: int, down: int, across: int, limit: int):
    """The ``limit`` others that share the most voters with each DAO of a block; of equal ones the first."""

    def most_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((-(-count // down), -(-count // across)), np.int32)
        block = None
        for batch in batches:
            if batch.num_rows:
                block = batch.column("block")[0].as_py()
                _add_pairs(counters, batch.column("own"), batch.column("others"))
        if block is None:
            return
        row, column = divmod(block, across)
        for place, dao in enumerate(range(row, count, down)):
            line = counters[place]
            if dao % across == column:
                line[dao // across] = 0
            least = max(1, np.partition(line, -limit)[-limit]) if limit < len(line) else 1
            found = np.flatnonzero(line >= least)
            found = found[np.argsort(-line[found], kind="stable")[:limit]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), dao, np.int32)), pa.array((found * across + column).astype(np.int32)), pa.array(line[found].astype(np.int64))],
                ["dao", "other", "shared_voters"])

    return most_shared


def shared_voters(lists: DataFrame, count: int, limit: int) -> DataFrame:
    """Per DAO (``dao``) the ``limit`` others (``other``) with the most ``shared_voters``, ranked.

    ``lists`` has the numbers of each voter's DAOs as ``all``, ``count`` is that of all DAOs.  The table of all pairs is dealt into blocks of
    bounded size, and each gets of every voter the DAOs that it has rows and columns for.  Pairs are made and counted
    where the block is: none is ever shuffled, though there are as many as the sum over voters of their DAO count squared."""
    blocks = -(-count**2 // PAIRS_PER_TASK)
    down = max(4 * lists.sparkSession.sparkContext.defaultParallelism, math.isqrt(blocks))
    across = -(-blocks // down)
    rows = lists.where(F.size("all") > 1).select("all", F.explode(F.array_distinct(F.transform("all", lambda d: d % down))).alias("row"))
    own = F.transform(F.filter("all", lambda d: d % down == F.col("row")), lambda d: (d / down).cast("int"))
    if across > 1:
        rows = rows.select("all", "row", F.explode(F.array_distinct(F.transform("all", lambda d: d % across))).alias("column"))
        others = F.transform(F.filter("all", lambda d: d % across == F.col("column")), lambda d: (d / across).cast("int"))
    else:
        rows, others = rows.withColumn("column", F.lit(0)), F.col("all")
    dealt = rows.select((F.col("row") * across + F.col("column")).cast("int").alias("block"), own.alias("own"), others.alias("others"))
    counted = dealt.repartitionById(down * across, "block").mapInArrow(_most_shared(count, down, across, limit), "dao int, other int, shared_voters long")
    # DAOs are numbered in the order of their ids, so ties go to the smaller id here too.
    return top_k_per_group(counted, ["dao"], [F.col("shared_voters").desc(), F.col("other").asc()], limit)


def _shared_with(edges: DataFrame, dao_id: str) -> DataFrame:
    """``shared_voters`` of one DAO with every other (``other_dao_id``) that has some.

    The DAOs of a voter are dealt over a number of tasks that grows with them, and counts are combined before the shuffle."""
    parts = F.ceil(F.col("daos") / DAOS_PER_TASK).cast("int")
    left = only_dao(edges, dao_id).select("voter", "dao_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    right = edges.select("voter", F.col("dao_id").alias("other_dao_id"), F.pmod(F.xxhash64("dao_id"), parts).cast("int").alias("part"))
    shared = left.join(right, ["voter", "part"]).where(F.col("dao_id") != F.col("other_dao_id"))
    return shared.groupBy("dao_id", "other_dao_id").agg(F.count("*").alias("shared_voters"))


def mutual_daos(votes: DataFrame, limit: int = 5, dao_start: DataFrame | None = None, dao_id: str | None = None,
                by_voter: DataFrame | None = None) -> DataFrame:
    """Per DAO A, the ``limit`` other DAOs sharing the most voters with it.

    ``percent`` is 100 x shared / A's voters; ties go to the smaller
    ``other_dao_id``.  The votes are scanned once.  From ``rollups.by_voter``,
    DAOs are named by their numbers."""
    from ..session import materialize

    percent = (F.lit(100.0) * F.col("shared_voters") / F.col("voters")).alias("percent")
    result = ["dao_id", F.col("rank").cast("int"), "other_dao_id", "shared_voters", percent]
    if by_voter is not None:
        sizes = by_voter.select(F.explode("daos").alias("dao_id")).where("dao_id >= 0").groupBy("dao_id").agg(F.count("*").alias("voters"))
        count = (sizes.agg(F.max("dao_id")).first()[0] or 0) + 1
        lists = by_voter.where("known").select(F.filter("daos", lambda d: d >= 0).alias("all"))
        top = shared_voters(lists, count, limit).withColumnsRenamed({"dao": "dao_id", "other": "other_dao_id"})
        return top.join(sizes, "dao_id").select(*result)
    edges = materialize(voter_dao_edges(votes, dao_start, dao_id))
    if dao_id is not None:
        top = top_k_per_group(_shared_with(edges, dao_id), ["dao_id"], [F.col("shared_voters").desc(), F.col("other_dao_id").asc()], limit)
        return top.join(edges.groupBy("dao_id").agg(F.count("*").alias("voters")), "dao_id").select(*result)
    daos = numbered_daos(edges)
    lists = edges.where("daos > 1 AND voter IS NOT NULL").join(daos, "dao_id").groupBy("voter").agg(F.collect_list("dao").alias("all"))
    top = shared_voters(lists, daos.count(), limit)
    return top.join(daos, "dao").join(daos.select(F.col("dao").alias("other"), F.col("dao_id").alias("other_dao_id")), "other").select(*result)


def _since_months(votes: DataFrame, months: int, as_of) -> DataFrame:
    if not months:
        return votes
    lo = add_months(report_day(as_of), -months)
    return votes.where(F.col("created_at") >= lit_instant(midnight(lo)))


def voter_power(votes: DataFrame, months: int = 0, as_of=None, dao_id: str | None = None) -> DataFrame:
    """Per (dao_id, voter): mean vp (each delivered row counts), distinct
    proposals and the latest vote time, over all time or the last ``months``
    rolling months before T."""
    return _since_months(only_dao(votes, dao_id), months, as_of).groupBy("dao_id", "voter").agg(
        F.avg("vp").alias("vp_avg"),
        F.count_distinct("proposal_id").alias("votes_count"),
        F.max("created_at").alias("last_vote_at"),
    )


def _rank_voters(power: DataFrame, offset: int, limit: int | None) -> DataFrame:
    order = [F.col("vp_avg").desc(), F.col("votes_count").desc(), F.col("last_vote_at").desc(), F.col("voter").asc()]
    return top_k_per_group(power, ["dao_id"], order, limit, offset=offset)


def top_voters(votes: DataFrame, months: int = 0, offset: int = 0, limit: int = 10, as_of=None,
               dao_id: str | None = None) -> DataFrame:
    """Per DAO, a page of voters by mean vp, then proposal count, then latest vote, descending."""
    ranked = _rank_voters(voter_power(votes, months, as_of, dao_id), offset, limit)
    return ranked.select("dao_id", F.col("rank").cast("int"), "voter", "vp_avg", "votes_count")


def voting_power_totals(votes: DataFrame, months: int = 0, as_of=None, dao_id: str | None = None) -> DataFrame:
    """Per DAO, the sum of the voters' mean vp and the number of voters; a
    named DAO without votes gives one row of zeros."""
    out = (
        voter_power(votes, months, as_of, dao_id)
        .groupBy("dao_id")
        .agg(F.coalesce(F.sum("vp_avg"), F.lit(0.0)).alias("total_avg_vp"), F.count("*").alias("voters"))
    )
    return with_zero_row(out, dao_id, {"total_avg_vp": 0.0, "voters": 0})


def top_voters_report(votes: DataFrame, months: int = 3, offset: int = 0, limit: int = 10, as_of=None,
                      dao_id: str | None = None) -> DataFrame:
    """A page of top voters per DAO with the DAO's totals over the same period.

    The per-voter aggregate is computed once and feeds both the ranking and the
    totals."""
    from ..session import materialize

    power = materialize(voter_power(votes, months, as_of, dao_id))
    totals = power.groupBy("dao_id").agg(F.sum("vp_avg").alias("total_avg_vp"), F.count("*").alias("voters"))
    ranked = _rank_voters(power, offset, limit)
    return ranked.join(totals, "dao_id").select(
        "dao_id", F.col("rank").cast("int"), "voter", "vp_avg", "votes_count", "total_avg_vp", "voters"
    )



def dao_voter_retention(votes: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO and calendar month over the DAO's whole span: distinct voters,
    and those of them who vote in the same DAO again the next month.

    Distinct voter-months are combined map-side; a window over each voter's own
    months (``lead``) tells whether the next calendar month follows, so no
    self-join is needed.  Months inside the span without votes give 0 and 0."""
    vm = only_dao(votes, dao_id).select("dao_id", "voter", utc_month("created_at").alias("m")).distinct()
    nxt = F.lead("m").over(Window.partitionBy("dao_id", "voter").orderBy("m"))
    counts = (
        vm.select("dao_id", "m", (nxt == F.add_months("m", 1)).alias("kept"))
        .groupBy("dao_id", F.col("m").alias("period_started"))
        .agg(F.count("*").alias("active_voters"), F.count_if(F.coalesce("kept", F.lit(False))).alias("retained_voters"))
    )
    return fill_gaps(counts, ["dao_id"], "period_started", "month")


def vote_revisions(votes: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO: how the vote log repeats itself.

    ``votes`` counts rows and ``copies`` the rows that exactly repeat another
    row (redeliveries, which averages over rows count again); ``pairs``
    counts distinct (proposal, voter) pairs, ``revoted_pairs`` those voted at
    more than one instant and ``changed_pairs`` those with more than one
    distinct choice.

    Exact copies are combined first (grouped by every column, map-side), then
    pairs, then DAOs, so a voter who repeats one vote many times is reduced
    before any shuffle.  "More than one" distinct instant or choice is told
    by least and greatest value, which combine map-side without the extra
    shuffle distinct counts would take."""
    rows = only_dao(votes, dao_id)
    copies = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    pairs = copies.groupBy("dao_id", "proposal_id", "voter").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        (F.min("created_at") != F.max("created_at")).alias("revoted"),
        (F.min("choice") != F.max("choice")).alias("changed"),
    )
    out = pairs.groupBy("dao_id").agg(
        F.sum("rows").alias("votes"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("copies"),
        F.count("*").alias("pairs"),
        F.count_if(F.coalesce("revoted", F.lit(False))).alias("revoted_pairs"),
        F.count_if(F.coalesce("changed", F.lit(False))).alias("changed_pairs"),
    )
    return with_zero_row(out, dao_id, {"votes": 0, "copies": 0, "pairs": 0, "revoted_pairs": 0, "changed_pairs": 0})


def voter_cohorts(votes: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO, cohort month and months since: the voters whose first vote in
    the DAO fell in the cohort month (UTC) and who vote in it again that many
    calendar months later (0 is the cohort month itself, so it holds the
    cohort's size).  Only months with such voters appear.

    Distinct voter-months are combined map-side; each voter's first month is
    a window over that voter's own months in the DAO, bounded by the number
    of months, never by the vote count; one aggregation then counts each
    (DAO, cohort, offset), combining map-side so a large DAO spreads over
    tasks by voter until then."""
    vm = only_dao(votes, dao_id).select("dao_id", "voter", utc_month("created_at").alias("m")).distinct()
    first = F.min("m").over(Window.partitionBy("dao_id", "voter"))
    return (
        vm.select("dao_id", first.alias("cohort_month"), "m")
        .groupBy("dao_id", "cohort_month", F.months_between("m", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count("*").alias("voters"))
    )


def power_concentration(votes: DataFrame, top: int = 10, months: int = 0, as_of=None,
                        dao_id: str | None = None) -> DataFrame:
    """Per DAO, how concentrated voting power is: voters, the sum of their
    mean vp, the part held by the ``top`` voters with the highest mean vp and
    by the single highest, and both as shares of the sum (null when the sum
    is not positive).  Over all time, or the last ``months`` rolling months.

    The per-voter aggregate is written once and feeds the totals and the
    ranking; the ranking keeps at most ``top`` rows per DAO and map task
    before its shuffle.  The top sum depends only on the ``top`` greatest
    means, so ties between voters cannot change it."""
    if top < 1:
        raise ValueError("top must be at least 1")
    from ..session import materialize

    power = materialize(voter_power(votes, months, as_of, dao_id))
    totals = power.groupBy("dao_id").agg(F.count("*").alias("voters"), F.sum("vp_avg").alias("total_power"))
    leaders = _rank_voters(power, 0, top).groupBy("dao_id").agg(
        F.sum("vp_avg").alias("top_power"), F.max("vp_avg").alias("top1_power")
    )
    share = F.col("total_power") > 0
    out = totals.join(leaders, "dao_id").select(
        "dao_id", "voters", "total_power", "top_power", "top1_power",
        F.when(share, F.col("top_power") / F.col("total_power")).alias("top_share"),
        F.when(share, F.col("top1_power") / F.col("total_power")).alias("top1_share"),
    )
    return with_zero_row(out, dao_id, {"voters": 0, "total_power": 0.0, "top_power": 0.0, "top1_power": 0.0})


def new_voter_sources(votes: DataFrame) -> DataFrame:
    """Per DAO and UTC month: voters whose first vote in the DAO fell in that
    month, and how many of them had voted in another DAO before it.  Only
    months with new voters appear.

    Each voter's first vote per DAO is combined map-side; the first vote
    anywhere is the least of those, a window over the voter's own DAO rows
    (bounded by the number of DAOs, never by votes), so no join back to the
    votes is needed."""
    first_here = votes.groupBy("dao_id", "voter").agg(F.min("created_at").alias("first_here"))
    first_anywhere = F.min("first_here").over(Window.partitionBy("voter"))
    return (
        first_here.select("dao_id", "first_here", first_anywhere.alias("first_anywhere"))
        .groupBy("dao_id", utc_month("first_here").alias("month_start"))
        .agg(
            F.count("*").alias("new_voters"),
            F.count_if(F.col("first_anywhere") < F.col("first_here")).alias("from_other_daos"),
        )
    )


def vote_hours(votes: DataFrame, dao_id: str | None = None) -> DataFrame:
    """Per DAO, UTC weekday (0 is Monday) and hour of day: vote rows and
    distinct voters, to see when each DAO's voters act.  Only hours with
    votes appear.

    The distinct count groups by (dao, weekday, hour, voter) first, combining
    map-side, so a large DAO spreads over tasks by voter."""
    return (
        only_dao(votes, dao_id)
        .groupBy("dao_id", F.weekday("created_at").alias("weekday"), F.hour("created_at").alias("hour"))
        .agg(F.count("*").alias("votes"), F.count_distinct("voter").alias("voters"))
    )


# Equivalent SQL (DuckDB, tables as views under their names) for the standard
# parameters: as_of 2026-09-20 12:00:00 UTC.  Tests compare the operators with it.

DAILY_ACTIVE_VOTERS_SQL = """
WITH v AS (SELECT dao_id, voter, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d,
                  created_at AT TIME ZONE 'UTC' AS ts FROM votes_raw),
daos AS (SELECT DISTINCT dao_id FROM v),
fv AS (SELECT dao_id, voter, CAST(min(ts) AS DATE) AS d FROM v GROUP BY 1, 2),
act AS (SELECT dao_id, d, count(DISTINCT voter) AS n FROM v WHERE d > DATE '2026-08-20' GROUP BY 1, 2),
nw AS (SELECT dao_id, d, count(*) AS n FROM fv WHERE d > DATE '2026-08-20' GROUP BY 1, 2),
grid AS (SELECT dao_id, CAST(unnest(generate_series(DATE '2026-08-20', DATE '2026-09-20', INTERVAL 1 DAY)) AS DATE) AS d
         FROM daos UNION SELECT dao_id, d FROM act UNION SELECT dao_id, d FROM nw)
SELECT dao_id, d AS period_started, coalesce(act.n, 0) AS active_voters, coalesce(nw.n, 0) AS new_voters
FROM grid LEFT JOIN act USING (dao_id, d) LEFT JOIN nw USING (dao_id, d)
"""

MONTHLY_ACTIVE_VOTERS_SQL = """
WITH v AS (SELECT dao_id, voter, created_at AT TIME ZONE 'UTC' AS ts FROM votes_raw),
act AS (SELECT dao_id, CAST(date_trunc('month', ts) AS DATE) AS m, count(DISTINCT voter) AS n FROM v GROUP BY 1, 2),
fv AS (SELECT dao_id, voter, CAST(date_trunc('month', min(ts)) AS DATE) AS m FROM v GROUP BY 1, 2),
nw AS (SELECT dao_id, m, count(*) AS n FROM fv GROUP BY 1, 2),
span AS (SELECT dao_id, min(m) AS lo, max(m) AS hi FROM act GROUP BY 1),
grid AS (SELECT dao_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT dao_id, m AS period_started, coalesce(act.n, 0) AS active_voters, coalesce(nw.n, 0) AS new_voters
FROM grid LEFT JOIN act USING (dao_id, m) LEFT JOIN nw USING (dao_id, m)
"""

MONTHLY_ACTIVE_VOTERS_WINDOW_SQL = """
WITH v AS (SELECT dao_id, voter, created_at AT TIME ZONE 'UTC' AS ts FROM votes_raw),
daos AS (SELECT DISTINCT dao_id FROM v),
act AS (SELECT dao_id, CAST(date_trunc('month', ts) AS DATE) AS m, count(DISTINCT voter) AS n FROM v GROUP BY 1, 2),
fv AS (SELECT dao_id, voter, CAST(date_trunc('month', min(ts)) AS DATE) AS m FROM v GROUP BY 1, 2),
nw AS (SELECT dao_id, m, count(*) AS n FROM fv GROUP BY 1, 2),
grid AS (SELECT dao_id, CAST(unnest(generate_series(DATE '2026-04-01', DATE '2026-09-01', INTERVAL 1 MONTH)) AS DATE) AS m
         FROM daos UNION SELECT dao_id, m FROM act WHERE m >= DATE '2026-04-01')
SELECT dao_id, m AS period_started, coalesce(act.n, 0) AS active_voters, coalesce(nw.n, 0) AS new_voters
FROM grid LEFT JOIN act USING (dao_id, m) LEFT JOIN nw USING (dao_id, m)
"""

VOTER_BUCKETS_SQL = """
WITH n AS (SELECT dao_id, voter, count(DISTINCT proposal_id) AS n FROM votes_raw GROUP BY 1, 2),
b AS (SELECT dao_id, CASE WHEN n >= 13 THEN 6 WHEN n >= 8 THEN 5 WHEN n >= 5 THEN 4 WHEN n >= 3 THEN 3
                          WHEN n = 2 THEN 2 ELSE 1 END AS bucket FROM n),
c AS (SELECT dao_id, bucket, count(*) AS voters FROM b GROUP BY 1, 2),
lo AS (SELECT dao_id, min(bucket) AS lo FROM c GROUP BY 1),
grid AS (SELECT dao_id, unnest(range(lo, 7)) AS bucket FROM lo)
SELECT dao_id, CAST(bucket AS INTEGER) AS bucket,
       CASE bucket WHEN 1 THEN '1' WHEN 2 THEN '2' WHEN 3 THEN '3-4' WHEN 4 THEN '5-7' WHEN 5 THEN '8-12' ELSE '13+' END
         AS label,
       coalesce(voters, 0) AS voters
FROM grid LEFT JOIN c USING (dao_id, bucket)
"""

VOTE_FREQUENCY_SQL = """
SELECT dao_id, n AS proposals_voted, count(*) AS voters
FROM (SELECT dao_id, voter, count(DISTINCT proposal_id) AS n FROM votes_raw GROUP BY 1, 2)
GROUP BY 1, 2
"""

VOTER_BUCKETS_CUMULATIVE_SQL = """
WITH n AS (SELECT dao_id, voter, count(DISTINCT proposal_id) AS n FROM votes_raw GROUP BY 1, 2)
SELECT dao_id, 1 AS threshold, '1' AS label, count(*) FILTER (WHERE n >= 1) AS voters FROM n GROUP BY 1
UNION ALL SELECT dao_id, 2, '2', count(*) FILTER (WHERE n >= 2) FROM n GROUP BY 1
UNION ALL SELECT dao_id, 5, '5', count(*) FILTER (WHERE n >= 5) FROM n GROUP BY 1
UNION ALL SELECT dao_id, 10, '10+', count(*) FILTER (WHERE n >= 10) FROM n GROUP BY 1
"""

EXCLUSIVE_VOTERS_SQL = """
WITH e AS (SELECT DISTINCT dao_id, voter FROM votes_raw),
d AS (SELECT voter, count(*) AS k FROM e GROUP BY 1)
SELECT dao_id, count(*) FILTER (WHERE k = 1) AS exclusive, count(*) AS total FROM e JOIN d USING (voter) GROUP BY 1
"""

MUTUAL_DAOS_SQL = """
WITH e AS (SELECT DISTINCT dao_id, voter FROM votes_raw),
n AS (SELECT dao_id, count(*) AS n FROM e GROUP BY 1),
p AS (SELECT a.dao_id, b.dao_id AS other_dao_id, count(*) AS shared
      FROM e a JOIN e b ON a.voter = b.voter AND a.dao_id <> b.dao_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dao_id ORDER BY shared DESC, other_dao_id) AS rk FROM p)
SELECT dao_id, CAST(rk AS INTEGER) AS rank, other_dao_id, shared AS shared_voters, 100.0 * shared / n.n AS percent
FROM r JOIN n USING (dao_id) WHERE rk <= 5
"""

TOP_VOTERS_SQL = """
WITH p AS (SELECT dao_id, voter, avg(vp) AS vp_avg, count(DISTINCT proposal_id) AS votes_count,
                  max(created_at) AS last_vote FROM votes_raw GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dao_id
                                   ORDER BY vp_avg DESC, votes_count DESC, last_vote DESC, voter) AS rk FROM p)
SELECT dao_id, CAST(rk AS INTEGER) AS rank, voter, vp_avg, votes_count FROM r WHERE rk <= 10
"""

VOTING_POWER_TOTALS_SQL = """
SELECT dao_id, sum(vp_avg) AS total_avg_vp, count(*) AS voters
FROM (SELECT dao_id, voter, avg(vp) AS vp_avg FROM votes_raw GROUP BY 1, 2) GROUP BY 1
"""

TOP_VOTERS_REPORT_SQL = """
WITH p AS (SELECT dao_id, voter, avg(vp) AS vp_avg, count(DISTINCT proposal_id) AS votes_count,
                  max(created_at) AS last_vote FROM votes_raw
           WHERE created_at >= TIMESTAMPTZ '2026-06-20 00:00:00+00' GROUP BY 1, 2),
t AS (SELECT dao_id, sum(vp_avg) AS total_avg_vp, count(*) AS voters FROM p GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY dao_id
                                   ORDER BY vp_avg DESC, votes_count DESC, last_vote DESC, voter) AS rk FROM p)
SELECT dao_id, CAST(rk AS INTEGER) AS rank, voter, vp_avg, votes_count, total_avg_vp, voters
FROM r JOIN t USING (dao_id) WHERE rk <= 10
"""

DAO_VOTER_RETENTION_SQL = """
WITH vm AS (SELECT DISTINCT dao_id, voter, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m
            FROM votes_raw),
c AS (SELECT a.dao_id, a.m, count(*) AS active_voters, count(b.voter) AS retained_voters
      FROM vm a LEFT JOIN vm b ON a.dao_id = b.dao_id AND a.voter = b.voter AND b.m = CAST(a.m + INTERVAL 1 MONTH AS DATE)
      GROUP BY 1, 2),
span AS (SELECT dao_id, min(m) AS lo, max(m) AS hi FROM c GROUP BY 1),
grid AS (SELECT dao_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT dao_id, m AS period_started, coalesce(active_voters, 0) AS active_voters,
       coalesce(retained_voters, 0) AS retained_voters
FROM grid LEFT JOIN c USING (dao_id, m)
"""

VOTE_REVISIONS_SQL = """
WITH c AS (SELECT dao_id, proposal_id, voter, created_at, choice, count(*) AS n
           FROM votes_raw GROUP BY ALL),
pairs AS (SELECT dao_id, proposal_id, voter, sum(n) AS rows, count(DISTINCT created_at) AS instants,
                 count(DISTINCT choice) AS choices
          FROM c GROUP BY 1, 2, 3),
d AS (SELECT dao_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM votes_raw) GROUP BY 1)
SELECT p.dao_id, sum(rows) AS votes, sum(rows) - any_value(d.distinct_rows) AS copies, count(*) AS pairs,
       count(*) FILTER (WHERE instants > 1) AS revoted_pairs, count(*) FILTER (WHERE choices > 1) AS changed_pairs
FROM pairs p JOIN d USING (dao_id) GROUP BY 1
"""

VOTER_COHORTS_SQL = """
WITH vm AS (SELECT DISTINCT dao_id, voter, CAST(date_trunc('month', created_at) AS DATE) AS m FROM votes_raw),
f AS (SELECT *, min(m) OVER (PARTITION BY dao_id, voter) AS cohort_month FROM vm)
SELECT dao_id, cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
       count(*) AS voters
FROM f GROUP BY 1, 2, 3
"""

POWER_CONCENTRATION_SQL = """
WITH p AS (SELECT dao_id, voter, avg(vp) AS a FROM votes_raw GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dao_id ORDER BY a DESC, voter) AS rk FROM p)
SELECT dao_id, count(*) AS voters, sum(a) AS total_power, sum(a) FILTER (WHERE rk <= 10) AS top_power,
       max(a) AS top1_power,
       CASE WHEN sum(a) > 0 THEN sum(a) FILTER (WHERE rk <= 10) / sum(a) END AS top_share,
       CASE WHEN sum(a) > 0 THEN max(a) / sum(a) END AS top1_share
FROM r GROUP BY 1
"""

NEW_VOTER_SOURCES_SQL = """
WITH h AS (SELECT dao_id, voter, min(created_at) AS first_here FROM votes_raw GROUP BY 1, 2),
a AS (SELECT *, min(first_here) OVER (PARTITION BY voter) AS first_anywhere FROM h)
SELECT dao_id, CAST(date_trunc('month', first_here) AS DATE) AS month_start, count(*) AS new_voters,
       count(*) FILTER (WHERE first_anywhere < first_here) AS from_other_daos
FROM a GROUP BY 1, 2
"""

VOTE_HOURS_SQL = """
SELECT dao_id, CAST(isodow(created_at) - 1 AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       count(*) AS votes, count(DISTINCT voter) AS voters
FROM votes_raw GROUP BY 1, 2, 3
"""
