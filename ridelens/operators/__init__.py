"""Domain-neutral transforms built from Spark's own operators."""

from ridelens.operators.ranking import extreme_rows, label_at_extreme, top_and_bottom
from ridelens.operators.reshape import pivot_fixed, unpivot_fixed

__all__ = ["extreme_rows", "label_at_extreme", "pivot_fixed", "top_and_bottom", "unpivot_fixed"]
