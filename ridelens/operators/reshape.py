"""Long-to-wide and wide-to-long over a fixed set of labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_fixed(df: DataFrame, keys: Sequence[str], label: str, value: str,
                labels: Sequence[str], names: Sequence[str] | None = None,
                default=0) -> DataFrame:
    """One column per known label, ``default`` where a key lacks it.

    Each column is the maximum of ``value`` on rows with that label and
    ``default`` on every other row of the key, so a key missing the label gets
    ``default``. Unknown labels get no column. One conditional aggregate per
    label keeps partial aggregation (``pivot`` would leave NULLs in gaps).
    """
    names = list(names or labels)
    return df.groupBy(*keys).agg(*[
        F.max(F.when(F.col(label) == lab, F.col(value)).otherwise(F.lit(default))).alias(name)
        for lab, name in zip(labels, names)])


def unpivot_fixed(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  label: str, value: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Wide columns back to (label, value) rows, one per column, in the given order."""
    labels = list(labels or columns)
    pairs = F.array(*[F.struct(F.lit(lab).alias(label), F.col(c).alias(value))
                      for lab, c in zip(labels, columns)])
    return df.select(*keys, F.inline(pairs))
