"""ballotlake: DAO governance analytics as Spark DataFrame and Structured Streaming jobs.

The package turns four append-only event logs (DAOs, proposals, votes and token
prices) and two curated tables (popularity adjustments and a feature whitelist)
into participation trends, voter overlap, proposal outcomes, voting-power
rankings and histograms, ecosystem totals, a popularity index and a
price-weighted leaderboard.  Every operator is a function from DataFrames to a
DataFrame and answers for all DAOs in one job.
"""

__version__ = "0.1.0"
