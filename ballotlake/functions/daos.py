"""Answering for one DAO instead of all of them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def checked_dao_id(dao_id: str) -> str:
    """The canonical lower-case form of a DAO id; an empty or malformed id raises ``ValueError``."""
    if not isinstance(dao_id, str) or not _UUID.match(dao_id.strip()):
        raise ValueError(f"not a DAO id: {dao_id!r}")
    return dao_id.strip().lower()


def only_dao(df: DataFrame, dao_id: str | None) -> DataFrame:
    """Rows of one DAO (a filter that reaches the Parquet scan), or all rows when ``dao_id`` is None."""
    if dao_id is None:
        return df
    return df.where(F.col("dao_id") == F.lit(checked_dao_id(dao_id)))


def with_zero_row(result: DataFrame, dao_id: str | None, zeros: dict) -> DataFrame:
    """For a named DAO absent from ``result``, add its row of zeros."""
    if dao_id is None:
        return result
    spark = result.sparkSession
    values = {"dao_id": checked_dao_id(dao_id), **zeros}
    row = spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in result.schema.fields]
    )
    return result.unionByName(row.join(result.select("dao_id"), "dao_id", "left_anti"))
