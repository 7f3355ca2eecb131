"""Runnable jobs: each reads the tables under ``root``, applies one operator with
its standard parameters and returns the result DataFrame.

Every job takes ``(spark, root)`` plus keyword overrides.  ``dao_id`` answers for one DAO,
and ``rollup_root`` names stored rollups to answer from.  Reports are pinned to
``STANDARD_AS_OF`` unless ``as_of`` is given, so reruns over the same tables
give the same answer.  Jobs that persist a table write it under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.series import fill_gaps as fill
from ..functions.time import utc_day
from ..operators import ecosystem, forecast, leaderboard, popularity, power, proposals, recommendations, reports, rollups, tallies, voters
from ..session import job_folder, materialize, use_utc
from ..sources import tables as _tables
from ..sources.messages import examine, rejected
from ..sources.repair import store_clean_votes
from ..sources.tables import read_table, store_upgraded_log, table_path, with_day
from ..streaming.ingest import FILES_PER_BATCH, LOG_SCHEMAS, ingest_counts, read_log, run_ingest
from ..streaming.rollups import run_rollup_maintenance

#: The instant the bundled reports are computed for.
STANDARD_AS_OF = "2026-09-20 12:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _stored(spark: SparkSession, rollup_root: str | None) -> dict[str, DataFrame]:
    """The merged rollups under a folder; none without one, and the votes are scanned instead."""
    return rollups.read_merged_rollups(spark, rollup_root) if rollup_root else {}


# --- ecosystem -------------------------------------------------------------

def voter_period_totals(spark, root, as_of=STANDARD_AS_OF, days=30):
    return ecosystem.voter_period_totals(_t(spark, root, "votes_raw"), days, as_of)


def proposal_period_totals(spark, root, as_of=STANDARD_AS_OF, days=30):
    return ecosystem.proposal_period_totals(_t(spark, root, "proposals_raw"), days, as_of)


def ecosystem_totals(spark, root, as_of=STANDARD_AS_OF, days=30):
    return ecosystem.ecosystem_totals(_t(spark, root, "votes_raw"), _t(spark, root, "proposals_raw"), days, as_of)


def ecosystem_monthly_daos(spark, root):
    return ecosystem.ecosystem_monthly_daos(_t(spark, root, "proposals_raw"))


def ecosystem_monthly_proposals(spark, root):
    return ecosystem.ecosystem_monthly_proposals(_t(spark, root, "proposals_raw"))


def ecosystem_monthly_voters(spark, root, rollup_root=None):
    stored = _stored(spark, rollup_root)
    return ecosystem.ecosystem_monthly_voters(_t(spark, root, "votes_raw"), stored.get("dao_month_voters"), stored.get("voter_start"))


def ecosystem_monthly_voters_approx(spark, root, rollup_root=None):
    stored = _stored(spark, rollup_root)
    return ecosystem.ecosystem_monthly_voters_approx(
        _t(spark, root, "votes_raw"), stored.get("month_voter_sketch"), stored.get("voter_start"))


def month_voter_sketch(spark, root, out=None):
    """Write one HLL sketch per month as a binary column, then read the stored
    sketches back, merge them and report their estimates."""
    path = out or job_folder(spark, "month_voter_sketch")
    rollups.month_voter_sketch(_t(spark, root, "votes_raw")).write.mode("errorifexists").parquet(path)

    stored = spark.read.schema(schemas.MONTH_VOTER_SKETCH).parquet(path)
    return rollups.sketch_estimates(stored)


# --- per-DAO voters --------------------------------------------------------

def daily_active_voters(spark, root, as_of=STANDARD_AS_OF, dao_id=None, rollup_root=None):
    stored = _stored(spark, rollup_root)
    return voters.daily_active_voters(_t(spark, root, "votes_raw"), as_of, stored.get("dao_voter_start"), dao_id)


def daily_active_voters_approx(spark, root, as_of=STANDARD_AS_OF, dao_id=None):
    return voters.daily_active_voters_approx(_t(spark, root, "votes_raw"), as_of, dao_id=dao_id)


def monthly_active_voters(spark, root, dao_id=None, rollup_root=None):
    return monthly_active_voters_window(spark, root, None, 0, dao_id, rollup_root)


def monthly_active_voters_window(spark, root, as_of=STANDARD_AS_OF, months=6, dao_id=None, rollup_root=None):
    stored = _stored(spark, rollup_root)
    return voters.monthly_active_voters(
        _t(spark, root, "votes_raw"), months, as_of, stored.get("dao_month_voters"), stored.get("dao_voter_start"), dao_id)


def monthly_active_voters_from_rollups(spark, root, dao_id=None, out=None):
    """Bring the stored rollups up to date with the vote log, then answer
    monthly active voters from them without reading the votes again."""
    return monthly_active_voters(spark, root, dao_id, _maintain(spark, root, out or job_folder(spark, "rollup_stream")))


def dao_voter_retention(spark, root, dao_id=None):
    return voters.dao_voter_retention(_t(spark, root, "votes_raw"), dao_id=dao_id)


def voter_buckets(spark, root, dao_id=None):
    return voters.voter_buckets(_t(spark, root, "votes_raw"), dao_id=dao_id)


def vote_frequency(spark, root, dao_id=None):
    return voters.vote_frequency(_t(spark, root, "votes_raw"), dao_id=dao_id)


def voter_buckets_cumulative(spark, root, thresholds=(1, 2, 5, 10), dao_id=None):
    return voters.voter_buckets_cumulative(_t(spark, root, "votes_raw"), thresholds, dao_id=dao_id)


def exclusive_voters(spark, root, dao_id=None, rollup_root=None):
    return voters.exclusive_voters(_t(spark, root, "votes_raw"), _stored(spark, rollup_root).get("dao_voter_start"), dao_id)


def mutual_daos(spark, root, limit=5, dao_id=None, rollup_root=None):
    stored = _stored(spark, rollup_root)
    return voters.mutual_daos(_t(spark, root, "votes_raw"), limit, stored.get("dao_voter_start"), dao_id=dao_id)


def top_voters(spark, root, months=0, offset=0, limit=10, as_of=STANDARD_AS_OF, dao_id=None):
    return voters.top_voters(_t(spark, root, "votes_raw"), months, offset, limit, as_of, dao_id=dao_id)


def voting_power_totals(spark, root, months=0, as_of=STANDARD_AS_OF, dao_id=None):
    return voters.voting_power_totals(_t(spark, root, "votes_raw"), months, as_of, dao_id=dao_id)


def top_voters_report(spark, root, months=3, offset=0, limit=10, as_of=STANDARD_AS_OF, dao_id=None):
    return voters.top_voters_report(_t(spark, root, "votes_raw"), months, offset, limit, as_of, dao_id=dao_id)


# --- rollups ---------------------------------------------------------------

def dao_month_voters(spark, root):
    return rollups.dao_month_voters(_t(spark, root, "votes_raw"))


def dao_voter_first_vote(spark, root):
    return rollups.dao_voter_start(_t(spark, root, "votes_raw"))


def voter_first_vote(spark, root):
    return rollups.voter_start(rollups.dao_voter_start(_t(spark, root, "votes_raw")))


def backfill_vote_rollups(spark, root, out=None):
    """Write the four rollups from the whole vote history, then return the
    merged exact rollups in long form, read back from what was written."""
    rollup_root = out or job_folder(spark, "vote_rollups")
    rollups.backfill_rollups(_t(spark, root, "votes_raw"), rollup_root)
    merged = rollups.read_merged_rollups(spark, rollup_root)
    return rollups.rollups_long(merged["dao_month_voters"], merged["dao_voter_start"], merged["voter_start"])


def load_vote_log(spark, root):
    use_utc(spark)
    return _tables.load_vote_log(spark, root)


# --- proposals -------------------------------------------------------------

def daily_new_proposals(spark, root, as_of=STANDARD_AS_OF, dao_id=None):
    return proposals.daily_new_proposals(_t(spark, root, "proposals_raw"), as_of, dao_id=dao_id)


def monthly_new_proposals(spark, root, dao_id=None):
    return proposals.monthly_new_proposals(_t(spark, root, "proposals_raw"), months=0, dao_id=dao_id)


def monthly_new_proposals_window(spark, root, as_of=STANDARD_AS_OF, months=6, dao_id=None):
    return proposals.monthly_new_proposals(_t(spark, root, "proposals_raw"), months=months, as_of=as_of, dao_id=dao_id)


def proposal_outcomes(spark, root, dao_id=None):
    return proposals.proposal_outcomes(_t(spark, root, "proposals_raw"), dao_id=dao_id)


def proposal_current_state(spark, root, out=None):
    """Fold the change log and write the current-state table; return it read back."""
    path = out or job_folder(spark, "proposal_current_state")
    state = proposals.proposal_current_state(_t(spark, root, "proposals_raw"))
    state.sortWithinPartitions("dao_id").write.mode("errorifexists").parquet(path)
    return spark.read.schema(state.schema).parquet(path)


def proposal_turnout(spark, root, dao_id=None):
    return proposals.proposal_turnout(_t(spark, root, "proposals_raw"), _t(spark, root, "votes_raw"), dao_id=dao_id)


def late_votes(spark, root, dao_id=None):
    return proposals.late_votes(_t(spark, root, "votes_raw"), _t(spark, root, "proposals_raw"), dao_id=dao_id)


def vote_timing(spark, root, dao_id=None):
    return proposals.vote_timing(_t(spark, root, "votes_raw"), _t(spark, root, "proposals_raw"), dao_id=dao_id)


def quorum_attainment(spark, root, dao_id=None):
    return proposals.quorum_attainment(_t(spark, root, "proposals_raw"), dao_id=dao_id)


def proposal_participation(spark, root, dao_id=None):
    return proposals.proposal_participation(_t(spark, root, "proposals_raw"), _t(spark, root, "votes_raw"), dao_id=dao_id)


def proposal_schedule(spark, root, dao_id=None):
    return proposals.proposal_schedule(_t(spark, root, "proposals_raw"), _t(spark, root, "votes_raw"), dao_id=dao_id)


def vote_revisions(spark, root, dao_id=None):
    return voters.vote_revisions(_t(spark, root, "votes_raw"), dao_id=dao_id)


def voter_cohorts(spark, root, dao_id=None):
    return voters.voter_cohorts(_t(spark, root, "votes_raw"), dao_id=dao_id)


def power_concentration(spark, root, dao_id=None):
    return voters.power_concentration(_t(spark, root, "votes_raw"), dao_id=dao_id)


def new_voter_sources(spark, root):
    return voters.new_voter_sources(_t(spark, root, "votes_raw"))


def vote_hours(spark, root, dao_id=None):
    return voters.vote_hours(_t(spark, root, "votes_raw"), dao_id=dao_id)


def category_monthly_voters(spark, root):
    return ecosystem.category_monthly_voters(_t(spark, root, "votes_raw"), _t(spark, root, "daos_raw"))


def app_monthly_usage(spark, root):
    return ecosystem.app_monthly_usage(_t(spark, root, "votes_raw"))


def upgrade_proposal_log(spark, root, as_of=STANDARD_AS_OF, out=None):
    """Upgrade the legacy proposal events, merge them with the current log and
    write the result as a table; return it read back."""
    path = out or job_folder(spark, "proposals_upgraded")
    return store_upgraded_log(with_day(_t(spark, root, "proposals_legacy")), with_day(_t(spark, root, "proposals_raw")), as_of, path)


# --- voting power in money -------------------------------------------------

def latest_token_price(spark, root, dao_id=None):
    return power.latest_token_price(_t(spark, root, "token_price"), dao_id=dao_id)


def voter_values(spark, root, months=0, as_of=STANDARD_AS_OF, dao_id=None):
    return power.voter_values(_t(spark, root, "votes_raw"), _t(spark, root, "token_price"), months, as_of, dao_id=dao_id)


def voter_value_histogram(spark, root, min_balance=1.0, months=0, as_of=STANDARD_AS_OF, dao_id=None):
    prices = _t(spark, root, "token_price")
    values = power.voter_values(power.of_priced_daos(_t(spark, root, "votes_raw"), prices), prices, months, as_of, dao_id)
    return power.voter_value_histogram(values, prices, min_balance, dao_id)


def voter_value_summary(spark, root, min_balance=1.0, months=0, as_of=STANDARD_AS_OF, dao_id=None):
    prices = _t(spark, root, "token_price")
    values = power.voter_values(power.of_priced_daos(_t(spark, root, "votes_raw"), prices), prices, months, as_of, dao_id)
    return power.voter_value_summary(values, prices, min_balance, dao_id)


# --- popularity ------------------------------------------------------------

def known_daos(spark, root):
    return popularity.known_daos(_t(spark, root, "daos_raw"))


def qualified_proposal_counts(spark, root, as_of=STANDARD_AS_OF, days=90):
    return popularity.qualified_proposal_counts(_t(spark, root, "proposals_raw"), _t(spark, root, "votes_raw"),
                                                days, as_of)


def dao_voter_counts(spark, root, as_of=STANDARD_AS_OF, days=90):
    return popularity.dao_voter_counts(_t(spark, root, "votes_raw"), days, as_of)


def dao_vote_counts(spark, root, as_of=STANDARD_AS_OF, days=90):
    return popularity.dao_vote_counts(_t(spark, root, "votes_raw"), days, as_of)


def dao_activity_measures(spark, root, as_of=STANDARD_AS_OF, days=90):
    return popularity.dao_activity_measures(_t(spark, root, "votes_raw"), days, as_of)


def active_additives(spark, root, as_of=STANDARD_AS_OF):
    return popularity.active_additives(_t(spark, root, "index_additive"), as_of)


def popularity_index(spark, root, as_of=STANDARD_AS_OF, days=90):
    return popularity.popularity_index(
        _t(spark, root, "daos_raw"), _t(spark, root, "proposals_raw"), _t(spark, root, "votes_raw"),
        _t(spark, root, "index_additive"), as_of, days,
    )


def popularity_refresh(spark, root, as_of=STANDARD_AS_OF, days=90, out=None):
    """Score every known DAO, publish one JSON message per DAO to a folder and
    return the published messages, read back."""
    path = out or job_folder(spark, "popularity_messages")
    popularity.publish_popularity_index(popularity_index(spark, root, as_of, days), path)
    return spark.read.schema("subject string, key string, value string").json(path)


# --- recounts and voter records ---------------------------------------------

def vote_tally_check(spark, root, dao_id=None):
    return tallies.vote_tally_check(_t(spark, root, "votes_raw"), _t(spark, root, "proposals_raw"), dao_id)


def proposal_race(spark, root, dao_id=None):
    return tallies.proposal_race(_t(spark, root, "votes_raw"), _t(spark, root, "proposals_raw"), dao_id)


def proposal_history(spark, root, dao_id=None, out=None):
    """Write the periods of validity of every proposal's state and spam flag; return them read back."""
    path = out or job_folder(spark, "proposal_history")
    periods = proposals.proposal_history(_t(spark, root, "proposals_raw"), dao_id)
    periods.write.mode("errorifexists").parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def clean_vote_log(spark, root, out=None):
    """Write a vote log without copies, split addresses and unusable votes, and a quarantine of the latter; return the log."""
    return store_clean_votes(_t(spark, root, "votes_raw"), out or job_folder(spark, "votes_clean"))


def turnout_forecast(spark, root, known_by="2026-01-01 00:00:00"):
    return forecast.turnout_forecast(_t(spark, root, "votes_raw"), _t(spark, root, "proposals_raw"), known_by)


def dao_recommendations(spark, root, limit=5):
    return recommendations.dao_recommendations(_t(spark, root, "votes_raw"), limit)


def voter_scorecard(spark, root, dao_id=None):
    return tallies.voter_scorecard(_t(spark, root, "votes_raw"), _t(spark, root, "proposals_raw"), dao_id)


def voting_value_history(spark, root, dao_id=None):
    return power.voting_value_history(_t(spark, root, "votes_raw"), _t(spark, root, "token_price"), dao_id)


def strategy_power(spark, root, dao_id=None):
    return power.strategy_power(_t(spark, root, "votes_raw"), _t(spark, root, "daos_raw"), dao_id)


def dao_report(spark, root, dao_id=None, as_of=STANDARD_AS_OF):
    """All reports on one DAO; on the one with the most voters if none is named."""
    votes, logged = _t(spark, root, "votes_raw"), _t(spark, root, "proposals_raw")
    return reports.dao_report(votes, logged, _t(spark, root, "token_price"), dao_id or reports.busiest_dao(votes, logged), as_of)


# --- leaderboard -----------------------------------------------------------

def whitelisted_daos(spark, root, feature="TOP"):
    return leaderboard.whitelisted_daos(_t(spark, root, "whitelist"), feature)


def dao_cohort(spark, root, as_of=STANDARD_AS_OF):
    return leaderboard.dao_cohort(leaderboard.whitelisted_daos(_t(spark, root, "whitelist")),
                                  _t(spark, root, "daos_raw"), as_of)


def token_price_change(spark, root, price_period="1W", as_of=STANDARD_AS_OF):
    return leaderboard.token_price_change(_t(spark, root, "token_price"), price_period, as_of)


def ended_proposal_snapshots(spark, root, interval="1M", as_of=STANDARD_AS_OF):
    return leaderboard.ended_proposal_snapshots(_t(spark, root, "proposals_raw"), interval, as_of)


def top_daos(spark, root, category="other", interval="1M", price_period="1W", as_of=STANDARD_AS_OF):
    return leaderboard.top_daos(
        _t(spark, root, "daos_raw"), _t(spark, root, "proposals_raw"), _t(spark, root, "token_price"),
        _t(spark, root, "whitelist"), category, interval, price_period, as_of,
    )


def top_new_daos(spark, root, as_of=STANDARD_AS_OF):
    return top_daos(spark, root, category="new", interval="1Y", price_period="24H", as_of=as_of)


# --- streaming ingest and rollup maintenance -------------------------------

def _ingest(spark, root, logs, out=None):

    use_utc(spark)
    folder = out or job_folder(spark, "ingest")
    run_ingest(spark, table_path(root, "bus_messages"), f"{folder}/tables", f"{folder}/checkpoints/{'-'.join(logs)}", logs)
    return f"{folder}/tables"


def ingest_vote_messages(spark, root, out=None):
    """Stream vote messages into the vote log; return the log as written."""

    return read_log(spark, _ingest(spark, root, ["votes_raw", "quarantine"], out), "votes_raw")


def ingest_proposal_messages(spark, root, out=None):
    """Stream the eight proposal subjects into the proposal log; return it as written."""

    return read_log(spark, _ingest(spark, root, ["proposals_raw", "quarantine"], out), "proposals_raw")


def ingest_dao_messages(spark, root, out=None):
    """Stream DAO messages into the DAO log; return it as written."""

    return read_log(spark, _ingest(spark, root, ["daos_raw", "quarantine"], out), "daos_raw")


def ingest_price_messages(spark, root, out=None):
    """Stream price messages into the price series; return it as written."""

    return read_log(spark, _ingest(spark, root, ["token_price", "quarantine"], out), "token_price")


def ingest_all_messages(spark, root, out=None):
    """Route every subject to its log in one streaming job; return the rows each target holds."""

    return ingest_counts(spark, _ingest(spark, root, ["votes_raw", "proposals_raw", "daos_raw", "token_price",
                                                       "quarantine"], out))


def message_quarantine(spark, root, out=None):
    """Write the known-subject messages that can't be decoded, with the reason; return them read back."""
    path = out or job_folder(spark, "quarantine")
    rejected(examine(_t(spark, root, "bus_messages"))).write.parquet(path)
    return spark.read.schema(schemas.QUARANTINE).parquet(path)


def maintain_vote_rollups(spark, root, out=None, max_files_per_trigger=FILES_PER_BATCH):
    """Read the vote log as a stream, add partial rollup states per batch, and
    return the merged exact rollups in long form."""

    merged = _stored(spark, _maintain(spark, root, out or job_folder(spark, "rollup_stream"), max_files_per_trigger))
    return rollups.rollups_long(merged["dao_month_voters"], merged["dao_voter_start"], merged["voter_start"])


def live_voter_reports(spark, root, out=None, max_files_per_trigger=FILES_PER_BATCH):
    """Bring the stored rollups up to date with the vote stream and answer four voter reports from them, without reading the votes again."""
    folder = _maintain(spark, root, out or job_folder(spark, "rollup_stream"), max_files_per_trigger)
    return reports.voter_reports(rollups.read_states(spark, folder)["dao_month_voters"])


def popularity_from_messages(spark, root, as_of=STANDARD_AS_OF, days=90, out=None, max_files_per_trigger=FILES_PER_BATCH):
    """Ingest the message log, score every DAO found in it and publish the scores; return them.

    Everything is kept under ``out``.  A run that was interrupted, or one after more messages have come in, goes on
    where the last one stopped, and publishes the scores anew."""
    use_utc(spark)
    folder = (out or job_folder(spark, "popularity")).rstrip("/")
    run_ingest(spark, table_path(root, "bus_messages"), f"{folder}/tables", f"{folder}/checkpoint", list(LOG_SCHEMAS), max_files_per_trigger)
    daos, proposed, votes = (read_log(spark, f"{folder}/tables", log) for log in ("daos_raw", "proposals_raw", "votes_raw"))
    scores = materialize(popularity.popularity_index(daos, proposed, votes, _t(spark, root, "index_additive"), as_of, days))
    popularity.publish_popularity_index(scores, f"{folder}/messages/{uuid.uuid4().hex}")
    return scores


def _maintain(spark, root, folder, max_files_per_trigger=FILES_PER_BATCH):
    """Add the votes that the rollups under ``folder`` don't have yet; returns the rollups' own folder."""
    use_utc(spark)
    run_rollup_maintenance(spark, table_path(root, "votes_raw"), f"{folder}/rollups", f"{folder}/checkpoint", max_files_per_trigger)
    return f"{folder}/rollups"


def fill_gaps(spark, root):
    """Daily vote rows per DAO over each DAO's whole active span, with zero rows
    for days without votes: the gap filler applied to a plain daily count."""

    votes = _t(spark, root, "votes_raw")
    daily = votes.groupBy("dao_id", utc_day("created_at").alias("period_started")).agg(F.count("*").alias("votes"))
    return fill(daily, ["dao_id"], "period_started", "day")
