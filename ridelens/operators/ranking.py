"""Rankings, extremes and top/bottom selections.

These run on aggregated rows (a few per city or city-month), never on raw
trips, so an unpartitioned window here orders a bounded set of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def top_and_bottom(df: DataFrame, measure: str, n: int, ties: Sequence[str],
                   label: str | None = None, top: str = "Top", bottom: str = "Bottom",
                   partition: Sequence[str] = ()) -> DataFrame:
    """Rows ranked 1..n from the high end or the low end of ``measure``, each once.

    NULL measures rank lowest: last from the top, first from the bottom. Ties
    break on ``ties`` ascending with NULLs first. With ``label`` set, a column of
    that name says ``top`` or ``bottom``; the top label wins a row in both.
    Adds ``_rank_desc`` which callers use for ordering and drop.
    """
    tie_order = [_asc(t) for t in ties]
    high = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last(), *tie_order)
    low = Window.partitionBy(*partition).orderBy(F.col(measure).asc_nulls_first(), *tie_order)
    ranked = (df.withColumn("_rank_desc", F.row_number().over(high))
                .withColumn("_rank_asc", F.row_number().over(low))
                .filter((F.col("_rank_desc") <= n) | (F.col("_rank_asc") <= n)))
    if label:
        ranked = ranked.withColumn(
            label, F.when(F.col("_rank_desc") <= n, F.lit(top)).otherwise(F.lit(bottom)))
    return ranked.drop("_rank_asc")


def extreme_rows(df: DataFrame, measure: str, label: str, highest: str, lowest: str) -> DataFrame:
    """Every row whose ``measure`` equals the overall maximum or minimum, labelled.

    The maximum and minimum come from a window over all rows of ``df``, which
    must be aggregated rows: the window gathers them in one task, so the input
    that produced them is computed once. The ``highest`` label wins when both
    hold. Rows with a NULL measure never match.
    """
    whole = Window.partitionBy()
    m = F.col(measure)
    return (df.withColumn("_hi", F.max(m).over(whole))
              .withColumn("_lo", F.min(m).over(whole))
              .filter((m == F.col("_hi")) | (m == F.col("_lo")))
              .withColumn(label, F.when(m == F.col("_hi"), F.lit(highest)).otherwise(F.lit(lowest)))
              .drop("_hi", "_lo"))


def label_at_extreme(value: str, measure: str, tie: str, highest: bool) -> Column:
    """Aggregate: the ``value`` at the greatest (or least) ``measure``, ties to the least ``tie``.

    One pass of partial and final aggregation, with no window or self-join.
    """
    key = F.struct((-F.col(measure)) if highest else F.col(measure), F.col(tie))
    return F.min_by(F.col(value), key)
