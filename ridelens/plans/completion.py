"""Fill gaps in a table of monthly targets from the levels of its cities and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import month_start, parse_day
from ridelens.session import work_dir
from ridelens.sources.tables import Tables, broadcast_if_bounded, tables_job

# Totals are met once none is off by more than this share.
TOLERANCE = 1e-9
ROUNDS_PER_CHECK = 4
MAX_CHECKS = 50


def fit_to_totals(cells: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Add `fitted`, a row level times a column level, to every cell.

    Iterative proportional fitting: all cells are scaled in turn until the fitted values of the given cells
    add up to what is given, in every row and every column. Cells without a value are scaled along and so
    get the level of their row and column. A row or column without any value has no level: null.
    """
    work_dir(cells.sparkSession)
    known = F.col(value).isNotNull()
    given = {key: F.sum(value).over(Window.partitionBy(key)).cast("double") for key in (row, column)}
    fit = cells.withColumns({"fitted": F.lit(1.0), "_row": given[row], "_column": given[column]}).checkpoint()
    fitted = {key: F.sum(F.when(known, F.col("fitted"))).over(Window.partitionBy(key)) for key in (row, column)}
    for _ in range(MAX_CHECKS):
        for _ in range(ROUNDS_PER_CHECK):
            for key, total in ((row, F.col("_row")), (column, F.col("_column"))):
                factor = F.when(total == 0, 0.0).otherwise(total / F.nullif(fitted[key], F.lit(0.0)))
                fit = fit.withColumn("fitted", F.col("fitted") * factor)
        fit = fit.checkpoint()
        # Columns were scaled last, so only rows can be off.
        gap = fit.select((F.abs(fitted[row] - F.col("_row")) / F.greatest("_row", F.lit(1.0))).alias("gap"))
        if (gap.agg(F.max("gap")).first()[0] or 0.0) <= TOLERANCE:
            return fit.drop("_row", "_column")
    raise ValueError("the given cells cannot be met by levels of rows and columns")


@tables_job
def complete_trip_targets(tables: Tables) -> DataFrame:
    """The trip target of every city and calendar month, estimated where none or no single one is given.

    `fitted` is the city's level times the month's; the fitted values of the given targets add up to those
    targets in each city and each month. A city without any target stays without one.
    """
    month = month_start(parse_day("month"))
    given = (tables.trip_targets.groupBy("city_id", month.alias("month"))
             .agg(F.collect_set("total_target_trips").alias("targets"))
             .select("city_id", "month", F.when(F.size("targets") == 1, F.col("targets")[0]).alias("given")))
    months = tables.calendar.select(month_start(parse_day("date")).alias("month")).dropna().distinct()
    cities = tables.city.select("city_id").dropna().distinct()
    grid = cities.crossJoin(broadcast_if_bounded(months))  # cities x months of the calendar, whatever the traffic
    fit = fit_to_totals(grid.join(given, ["city_id", "month"], "left"), "city_id", "month", "given")
    return fit.select("city_id", "month", "given", "fitted",
                      F.coalesce(F.col("given").cast("long"), F.round("fitted").cast("long")).alias("target_trips"))
