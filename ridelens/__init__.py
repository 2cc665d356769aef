"""ridelens: ride-hailing analytics on Spark.

Loads and validates a star schema of trips, cities, calendar days, monthly
passenger counts and monthly targets, and reports on fares, demand, repeat
passengers and target attainment. Every report is a function from DataFrames
to a DataFrame built from Spark's own operators, so Catalyst plans, prunes and
pushes down the work.
"""

from ridelens.session import build_session, work_dir
from ridelens.sources.tables import Tables

__all__ = ["Tables", "build_session", "work_dir"]
