"""Repairs of the vote log: votes that never reached it, as after a failed write, and rows that distort what is counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ZERO_UUID
from ..session import materialize


def lost_votes(delivered: DataFrame, log: DataFrame) -> DataFrame:
    """The rows of ``delivered`` whose DAO, proposal, voter and time no row of ``log`` has; equal rows once.

    Nulls and empty texts are compared like any other value, and DAO ids in lower case."""
    stored = log.select(F.lower("dao_id").alias("_dao"), F.col("proposal_id").alias("_proposal"), F.col("voter").alias("_voter"), F.col("created_at").alias("_at"))
    same = (F.lower("dao_id").eqNullSafe(F.col("_dao")) & F.col("proposal_id").eqNullSafe(F.col("_proposal"))
            & F.col("voter").eqNullSafe(F.col("_voter")) & F.col("created_at").eqNullSafe(F.col("_at")))
    return delivered.join(stored, same, "left_anti").distinct()


def restore_votes(delivered: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Write ``log`` with its lost votes to ``path``, a new folder, and return these votes.

    The rows of ``log`` stay as they are, repeated ones included.  Run again over the repaired log, it finds nothing."""
    lost = materialize(lost_votes(delivered, log).select(*log.columns))
    log.unionByName(lost).write.mode("errorifexists").parquet(path)
    return lost


def clean_votes(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable rows of a vote log, equal ones once, and all others with the ``reason`` why they are not usable.

    DAO ids become lower case, and so do voters that are hexadecimal addresses; any other voter keeps its spelling.  A row
    without a proposal or voter (empty text) or with the all-zero DAO id is unusable.  A null is kept as it is.  Votes
    that differ in any column all stay.  Cleaning the result again changes nothing."""
    address = F.col("voter").rlike(r"\A0[xX][0-9a-fA-F]+\z")
    united = votes.withColumns({"dao_id": F.lower("dao_id"), "voter": F.when(address, F.lower("voter")).otherwise(F.col("voter"))})
    reason = (F.when(F.col("dao_id") == ZERO_UUID, "no DAO").when(F.col("proposal_id") == "", "no proposal").when(F.col("voter") == "", "no voter"))
    judged = united.withColumn("reason", reason)
    return judged.where("reason IS NULL").drop("reason").distinct(), judged.where("reason IS NOT NULL")


def store_clean_votes(votes: DataFrame, path: str) -> DataFrame:
    """Write the cleaned log to ``path``/votes and the unusable rows to ``path``/quarantine, both new folders; return the log read back."""
    clean, unusable = clean_votes(votes)
    unusable.write.mode("errorifexists").parquet(f"{path}/quarantine")
    clean.write.mode("errorifexists").parquet(f"{path}/votes")
    return votes.sparkSession.read.schema(clean.schema).parquet(f"{path}/votes")


# Equivalent SQL (DuckDB).

CLEAN_VOTE_LOG_SQL = """
SELECT DISTINCT lower(dao_id) AS dao_id, created_day, created_at, proposal_id,
       CASE WHEN regexp_full_match(voter, '0[xX][0-9a-fA-F]+') THEN lower(voter) ELSE voter END AS voter, app, choice, vp, vp_by_strategy, vp_state
FROM votes_raw
WHERE (dao_id = '00000000-0000-0000-0000-000000000000') IS NOT TRUE AND (proposal_id = '') IS NOT TRUE AND (voter = '') IS NOT TRUE
"""
