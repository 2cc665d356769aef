"""Pieces shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import as_date_literal
from ridelens.sources.tables import Tables

# The nine repeat-trip buckets, in bucket order: two trips up to ten or more.
BUCKET_LABELS = ("2-Trips", "3-Trips", "4-Trips", "5-Trips", "6-Trips",
                 "7-Trips", "8-Trips", "9-Trips", "10-Trips")

MONEY = "decimal(38,2)"


def rows_where(condition: Column) -> Column:
    """Aggregate over the trip-day rollup: trip rows on which ``condition`` holds, 0 if none."""
    return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0).cast("long"))


def with_city_name(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Attach ``city_name`` by exact ``city_id``; ``how='left'`` keeps unknown ids."""
    return df.join(tables.city_dim, "city_id", how)


def lookback_cutoff(tables: Tables, as_of=None, months: int = 6) -> Column:
    """``as_of`` minus ``months`` calendar months, clamped to the month's end.

    Without ``as_of`` the reference day is the calendar's last day, taken by a
    scalar subquery so the report stays reproducible instead of following the
    wall clock.
    """
    return F.add_months(reference_day(tables, as_of), -months)


def reference_day(tables: Tables, as_of=None) -> Column:
    """The report's reference day: ``as_of`` or the calendar's last day."""
    if as_of is not None:
        return as_date_literal(as_of)
    from ridelens.functions.dates import parse_day
    return tables.calendar.agg(F.max(parse_day("date"))).scalar()

