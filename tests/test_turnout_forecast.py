import os

from pyspark.sql import functions as F

from ballotlake.operators.forecast import first_day_turnout, turnout_forecast
from ballotlake.session import materialize
from ballotlake.sources.tables import read_table

from .helpers import DAO_A, proposals, rows, ts, votes


def epoch(text):
    return int(ts(text + "+00:00").timestamp())


def test_beats_one_factor_for_all(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    cast, log = read_table(spark, root, "votes_raw"), read_table(spark, root, "proposals_raw")
    turnout = materialize(first_day_turnout(cast, log, "2100-01-01 00:00:00"))
    factor = turnout.where("ended_at < TIMESTAMP '2026-01-01'").agg(F.sum("final") / F.sum("early_voters")).first()[0]
    both = turnout_forecast(cast, log).join(turnout.drop("early_voters"), ["dao_id", "proposal_id"])
    plain, ours, n = both.agg(*(F.avg(F.abs(F.log(f / F.col("final")))) for f in (F.col("early_voters") * factor, F.col("forecast"))), F.count("*")).first()
    assert n >= 1000 and ours <= 0.85 * plain


def test_only_the_first_day_counts(spark):
    log = proposals(spark, [
        {"proposal_id": "old", "start": epoch("2025-05-01 00:00:00"), "end": epoch("2025-05-04 00:00:00")},
        {"proposal_id": "new", "start": epoch("2026-05-01 00:00:00"), "end": epoch("2026-05-04 00:00:00")},
        {"proposal_id": "late", "start": epoch("2026-05-01 00:00:00"), "end": epoch("2026-05-04 00:00:00")}])
    old = [(DAO_A, f"2025-05-0{day} 00:00:00", "old", voter, 1) for day, voter in ((1, "a"), (2, "b"), (3, "c"), (3, "d"))]
    new = [(DAO_A, "2026-05-02 00:00:00", "new", "a", 1), (DAO_A, "2026-05-02 00:00:00", "new", "a", 1)]
    after = [(DAO_A, "2026-05-02 00:00:01", proposal, voter, 1) for proposal in ("new", "late") for voter in "bcdefg"]
    (short,), (full,) = (rows(turnout_forecast(votes(spark, cast), log)) for cast in (old + new, old + new + after))
    assert short == full and short[1:3] == ("new", 1) and 1 < short[3] <= 4
    assert rows(turnout_forecast(votes(spark, new + after), log)) == [(DAO_A, "new", 1, 1.0)]
