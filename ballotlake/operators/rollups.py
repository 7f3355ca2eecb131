"""Vote rollups: mergeable partial states of the vote log.

* ``dao_month_voters``: exact voter sets per (DAO, calendar month), as distinct rows.
* ``dao_voter_start``: first vote of each voter in each DAO; also the voter-DAO edge list.
* ``voter_start``: first vote of each voter anywhere.
* ``month_voter_sketch``: an HLL sketch of the voters of each month.

Each state merges by set union, ``min`` or sketch union, all of which are
idempotent, so a replayed batch or a backfill that overlaps a stream
changes no merged result.  Readers always merge first: a stored state may hold
several rows per key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_month

#: Follows the number of any month.
_NO_MONTH = 2**31 - 1

#: log2 of the number of HLL buckets; 2^14 buckets give about 0.8% standard error.
SKETCH_LG_K = 14


def dao_month_voters(votes: DataFrame) -> DataFrame:
    """Distinct (dao_id, month_start, voter)."""
    return votes.select("dao_id", utc_month("created_at").alias("month_start"), "voter").distinct()


def dao_voter_start(votes: DataFrame) -> DataFrame:
    """Earliest vote per (dao_id, voter)."""
    return votes.groupBy("dao_id", "voter").agg(F.min("created_at").alias("first_vote_at"))


def voter_start(votes_or_dao_start: DataFrame) -> DataFrame:
    """Earliest vote per voter, from votes or from a ``dao_voter_start`` state."""
    ts = "first_vote_at" if "first_vote_at" in votes_or_dao_start.columns else "created_at"
    return votes_or_dao_start.groupBy("voter").agg(F.min(ts).alias("first_vote_at"))


def month_voter_sketch(votes: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HLL sketch of the month's voters per calendar month, as binary."""
    return votes.groupBy(utc_month("created_at").alias("month_start")).agg(
        F.hll_sketch_agg("voter", lg_k).alias("sketch")
    )


def merge_dao_month_voters(states: DataFrame) -> DataFrame:
    return states.select("dao_id", "month_start", "voter").distinct()


def merge_dao_voter_start(states: DataFrame) -> DataFrame:
    return states.groupBy("dao_id", "voter").agg(F.min("first_vote_at").alias("first_vote_at"))


def merge_voter_start(states: DataFrame) -> DataFrame:
    return states.groupBy("voter").agg(F.min("first_vote_at").alias("first_vote_at"))


def merge_month_voter_sketch(states: DataFrame) -> DataFrame:
    return states.groupBy("month_start").agg(F.hll_union_agg("sketch", True).alias("sketch"))


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    """Merged sketches read as distinct-voter estimates."""
    return merge_month_voter_sketch(sketches).select(
        "month_start", F.hll_sketch_estimate("sketch").cast("double").alias("estimate")
    )


def rollups_long(dao_month: DataFrame, dao_start: DataFrame, voter_first: DataFrame) -> DataFrame:
    """The three exact rollups in one long form:
    ``rollup, dao_id, month_start, voter, first_vote_at``."""
    null_date = F.lit(None).cast("date")
    null_ts = F.lit(None).cast("timestamp")
    return (
        dao_month.select(F.lit("dao_month_voters").alias("rollup"), "dao_id", "month_start", "voter",
                         null_ts.alias("first_vote_at"))
        .unionByName(dao_start.select(F.lit("dao_voter_start").alias("rollup"), "dao_id",
                                      null_date.alias("month_start"), "voter", "first_vote_at"))
        .unionByName(voter_first.select(F.lit("voter_start").alias("rollup"), F.lit(None).cast("string").alias("dao_id"),
                                        null_date.alias("month_start"), "voter", "first_vote_at"))
    )


ROLLUP_NAMES = ("dao_month_voters", "dao_voter_start", "voter_start", "month_voter_sketch")


def by_voter(dao_month: DataFrame, daos: DataFrame) -> DataFrame:
    """One row per voter with all that reports ask of them, from states of ``dao_month_voters``, merged or not; stored.

    ``daos`` are the numbers of the voter's DAOs, by ``voters.numbered_daos``; -1 stands for a null id.  ``months`` has
    (``dao_id``, ``m``, ``first_m``) for each month with votes in a DAO, ``first_m`` only in the first one.  ``known`` tells
    whether the voter has a name.  States are combined before the one shuffle, as pairs of small numbers packed
    into a long, and what is stored has no texts, so this takes much less room than the states."""
    from ..session import materialize

    dao, month = F.coalesce("dao", F.lit(-1)), F.year("month_start") * 12 + F.month("month_start") - 1
    pair = F.shiftleft(dao.cast("long"), 32) + F.coalesce(month, F.lit(_NO_MONTH))
    listed = dao_month.join(daos.select("dao_id", "dao"), "dao_id", "left").groupBy("voter").agg(F.sort_array(F.collect_set(pair)).alias("pairs"))

    def dao_of(p):
        return F.shiftright(p, 32).cast("int")

    def entry(p, i):
        m = p.bitwiseAND(0xFFFFFFFF).cast("int")
        day = F.when(m != _NO_MONTH, F.make_date((m / 12).cast("int"), m % 12 + 1, F.lit(1)))
        first = F.col("voter").isNotNull() & (dao_of(p) >= 0) & ((i == 0) | (dao_of(F.get("pairs", i - 1)) != dao_of(p)))
        return F.struct(dao_of(p).alias("dao_id"), day.alias("m"), F.when(first, day).alias("first_m"))

    return materialize(listed.select(
        F.col("voter").isNotNull().alias("known"), F.array_distinct(F.transform("pairs", dao_of)).alias("daos"), F.transform("pairs", entry).alias("months")))


def voter_months(votes: DataFrame) -> DataFrame:
    """Distinct (dao_id, voter, month_start) with the earliest vote in it: every
    rollup is a projection or a re-aggregation of this one intermediate.

    All rows of a voter meet in one partition, so that the rollups need no further
    shuffle and their files name each voter once."""
    return votes.select("dao_id", "voter", "created_at").repartition("voter").groupBy("dao_id", "voter", utc_month("created_at").alias("month_start")).agg(
        F.min("created_at").alias("first_vote_at")
    )


def states_of(vm: DataFrame) -> dict[str, DataFrame]:
    """The four partial states of a batch, from its ``voter_months``."""
    return {
        "dao_month_voters": vm.select("dao_id", "month_start", "voter"),
        "dao_voter_start": vm.groupBy("dao_id", "voter").agg(F.min("first_vote_at").alias("first_vote_at")),
        "voter_start": vm.groupBy("voter").agg(F.min("first_vote_at").alias("first_vote_at")),
        "month_voter_sketch": vm.groupBy("month_start").agg(F.hll_sketch_agg("voter", SKETCH_LG_K).alias("sketch")),
    }


#: The leading key of each rollup, by which its files are sorted.
ROLLUP_SORT_KEYS = {"dao_month_voters": "dao_id", "dao_voter_start": "dao_id", "voter_start": "voter",
                    "month_voter_sketch": "month_start"}


#: Ids are hexadecimal text, which Zstandard halves, and recur within a file: room for a dictionary of all its voters.
STATE_FILES = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}


def write_states(states: dict[str, DataFrame], rollup_root: str, batch_id: str) -> None:
    """Write one batch's states as ``<rollup>/batch_id=<n>``.

    A batch that runs again replaces its own states, which leaves
    the merged result unchanged.  Rows are sorted by their leading key within
    each file so row-group statistics let readers skip data.  The four tables
    are written as concurrent jobs."""
    from ..streaming.tables import write_batches

    root = rollup_root.rstrip("/")
    write_batches([(df, f"{root}/{name}", ROLLUP_SORT_KEYS[name]) for name, df in states.items()], batch_id, STATE_FILES)


def backfill_rollups(votes: DataFrame, rollup_root: str) -> None:
    """Fill the four rollups from the whole vote history.

    Each backfill is a batch of its own, so a later one adds what has come in
    since.  Because every merge is idempotent, overlap with streamed batches or
    earlier backfills is harmless.  The votes are scanned once: their voter-month
    aggregate is stored and the four states are derived from it."""
    from ..session import materialize

    write_states(states_of(materialize(voter_months(votes))), rollup_root, f"backfill-{uuid.uuid4().hex}")


def rollup_schemas() -> dict:
    """The stored rollups under a rollup root and the schema of their partial states."""
    from .. import schemas

    return {
        "dao_month_voters": schemas.DAO_MONTH_VOTERS,
        "dao_voter_start": schemas.DAO_VOTER_START,
        "voter_start": schemas.VOTER_START,
        "month_voter_sketch": schemas.MONTH_VOTER_SKETCH,
    }


def read_states(spark, rollup_root: str) -> dict[str, DataFrame]:
    """The partial states of the rollups under ``rollup_root``, not merged.

    Batches that only some of the rollups have yet, because they are being written, are left out of all of them, so
    that reports from several rollups agree."""
    from ..streaming.tables import batches_of, read_batches

    root = rollup_root.rstrip("/")
    whole = set.intersection(*(batches_of(spark, f"{root}/{name}") for name in rollup_schemas()))
    return {name: read_batches(spark, f"{root}/{name}", schema, whole) for name, schema in rollup_schemas().items()}


def read_merged_rollups(spark, rollup_root: str) -> dict[str, DataFrame]:
    """Merge the rollups under ``rollup_root``, of the batches that all of them have."""
    read = read_states(spark, rollup_root)
    return {
        "dao_month_voters": merge_dao_month_voters(read["dao_month_voters"]),
        "dao_voter_start": merge_dao_voter_start(read["dao_voter_start"]),
        "voter_start": merge_voter_start(read["voter_start"]),
        "month_voter_sketch": merge_month_voter_sketch(read["month_voter_sketch"]),
    }


# Equivalent SQL (DuckDB) of the exact rollups.

DAO_MONTH_VOTERS_SQL = """
SELECT DISTINCT dao_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month_start, voter
FROM votes_raw
"""

DAO_VOTER_FIRST_VOTE_SQL = "SELECT dao_id, voter, min(created_at) AS first_vote_at FROM votes_raw GROUP BY 1, 2"

VOTER_FIRST_VOTE_SQL = "SELECT voter, min(created_at) AS first_vote_at FROM votes_raw GROUP BY 1"

VOTE_ROLLUPS_SQL = """
SELECT 'dao_month_voters' AS rollup, dao_id, month_start, voter, CAST(NULL AS TIMESTAMPTZ) AS first_vote_at
FROM (""" + DAO_MONTH_VOTERS_SQL + """)
UNION ALL SELECT 'dao_voter_start', dao_id, CAST(NULL AS DATE), voter, first_vote_at FROM (""" + DAO_VOTER_FIRST_VOTE_SQL + """)
UNION ALL SELECT 'voter_start', CAST(NULL AS VARCHAR), CAST(NULL AS DATE), voter, first_vote_at
FROM (""" + VOTER_FIRST_VOTE_SQL + """)
"""
