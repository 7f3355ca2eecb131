"""Declared schemas of the base tables, rollups and the message envelope.

Tables are always read with these schemas; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


VOTES = _s(
    ("dao_id", StringType()),
    ("created_day", DateType()),
    ("created_at", TimestampType()),
    ("proposal_id", StringType()),
    ("voter", StringType()),
    ("app", StringType()),
    ("choice", StringType()),
    ("vp", DoubleType()),
    ("vp_by_strategy", ArrayType(DoubleType())),
    ("vp_state", StringType()),
)

_PROPOSAL_COLUMNS = (
    ("dao_id", StringType()),
    ("event_type", StringType()),
    ("created_day", DateType()),
    ("created_at", TimestampType()),
    ("proposal_id", StringType()),
    ("network", StringType()),
    ("strategies", StringType()),
    ("author", StringType()),
    ("type", StringType()),
    ("title", StringType()),
    ("body", StringType()),
    ("choices", ArrayType(StringType())),
    ("start", LongType()),
    ("end", LongType()),
    ("quorum", FloatType()),
    ("state", StringType()),
    ("scores", ArrayType(FloatType())),
    ("scores_state", StringType()),
    ("scores_total", FloatType()),
    ("scores_updated", IntegerType()),
    ("votes", IntegerType()),
)

PROPOSALS_LEGACY = _s(*_PROPOSAL_COLUMNS)
PROPOSALS = _s(*_PROPOSAL_COLUMNS, ("event_time", TimestampType()), ("spam", BooleanType()))

DAOS = _s(
    ("dao_id", StringType()),
    ("event_type", StringType()),
    ("created_day", DateType()),
    ("created_at", TimestampType()),
    ("network", StringType()),
    ("strategies", StringType()),
    ("categories", ArrayType(StringType())),
    ("followers_count", IntegerType()),
    ("proposals_count", IntegerType()),
    ("event_time", TimestampType()),
)

TOKEN_PRICE = _s(
    ("dao_id", StringType()),
    ("created_day", DateType()),
    ("created_at", TimestampType()),
    ("price", FloatType()),
)

INDEX_ADDITIVE = _s(
    ("dao_id", StringType()),
    ("additive", DoubleType()),
    ("start_at", DateType()),
    ("finish_at", DateType()),
)

WHITELIST = _s(
    ("dao_id", StringType()),
    ("original_id", StringType()),
    ("feature_type", StringType()),
    ("disabled", BooleanType()),
    ("created_at", DateType()),
)

MESSAGES = _s(
    ("subject", StringType()),
    ("value", StringType()),
    ("received_at", TimestampType()),
    ("seq", LongType()),
)

QUARANTINE = _s(
    ("seq", LongType()),
    ("subject", StringType()),
    ("value", StringType()),
    ("received_at", TimestampType()),
    ("reason", StringType()),
)

DAO_MONTH_VOTERS = _s(("dao_id", StringType()), ("month_start", DateType()), ("voter", StringType()))
DAO_VOTER_START = _s(("dao_id", StringType()), ("voter", StringType()), ("first_vote_at", TimestampType()))
VOTER_START = _s(("voter", StringType()), ("first_vote_at", TimestampType()))
MONTH_VOTER_SKETCH = _s(("month_start", DateType()), ("sketch", BinaryType()))

ROLLUPS_LONG = _s(
    ("rollup", StringType()),
    ("dao_id", StringType()),
    ("month_start", DateType()),
    ("voter", StringType()),
    ("first_vote_at", TimestampType()),
)

TABLES = {
    "votes_raw": VOTES,
    "proposals_raw": PROPOSALS,
    "proposals_legacy": PROPOSALS_LEGACY,
    "daos_raw": DAOS,
    "token_price": TOKEN_PRICE,
    "index_additive": INDEX_ADDITIVE,
    "whitelist": WHITELIST,
    "bus_messages": MESSAGES,
}

ZERO_UUID = "00000000-0000-0000-0000-000000000000"
