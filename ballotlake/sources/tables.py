"""Typed scans of the base tables and the schema upgrade of old event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import as_instant, lit_instant, utc_day


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    Columns absent from the files read as null."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def with_day(log: DataFrame) -> DataFrame:
    """``log`` with ``created_day`` derived from ``created_at`` where it is null.

    Filters on the derived day don't reach the scan; ``functions.time.created_since`` does."""
    return log.withColumn("created_day", F.coalesce(F.col("created_day"), utc_day("created_at")))


def load_vote_log(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the vote log with its declared types; ``created_day`` is
    kept where present and derived from ``created_at`` where it is null."""
    return with_day(read_table(spark, root, "votes_raw"))


def upgrade_event_log(old_rows: DataFrame, current: DataFrame, as_of) -> DataFrame:
    """Bring rows written before ``event_time`` and ``spam`` existed up to the
    current schema and append them to the current log.

    A missing ``event_time`` becomes ``as_of`` and a missing ``spam`` false;
    all other columns are copied unchanged.  Nothing is merged or dropped, so a
    proposal present in both logs keeps every row."""
    fills = {"event_time": lit_instant(as_instant(as_of)), "spam": F.lit(False)}
    upgraded = old_rows
    for field in current.schema.fields:
        if field.name not in old_rows.columns:
            upgraded = upgraded.withColumn(field.name, fills.get(field.name, F.lit(None)).cast(field.dataType))
    return current.unionByName(upgraded.select(*current.columns))


def store_upgraded_log(old_rows: DataFrame, current: DataFrame, as_of, path: str) -> DataFrame:
    """Write the upgraded log to ``path``, a new folder, and return it read back."""
    merged = upgrade_event_log(old_rows, current, as_of)
    merged.write.mode("errorifexists").parquet(path)
    return merged.sparkSession.read.schema(merged.schema).parquet(path)


# Equivalent SQL (DuckDB) of the table-level jobs.

LOAD_VOTE_LOG_SQL = """
SELECT dao_id, coalesce(created_day, CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS created_day, created_at,
       proposal_id, voter, app, choice, vp, vp_by_strategy, vp_state
FROM votes_raw
"""

UPGRADE_PROPOSAL_LOG_SQL = """
SELECT * FROM proposals_raw
UNION ALL
SELECT *, TIMESTAMPTZ '2026-09-20 12:00:00+00' AS event_time, false AS spam FROM proposals_legacy
"""
