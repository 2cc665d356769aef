"""Column helpers: date parsing, exact rounding, key normalisation."""

from ridelens.functions.dates import (
    day_type_of,
    is_weekday,
    is_weekend,
    lag_micros,
    month_label,
    month_start,
    parse_day,
)
from ridelens.functions.numeric import exact_mean, rounded_quotient, unrounded_quotient
from ridelens.functions.keys import normalize_city_id

__all__ = [
    "day_type_of", "exact_mean", "is_weekday", "is_weekend", "lag_micros", "month_label",
    "month_start", "normalize_city_id", "parse_day", "rounded_quotient", "unrounded_quotient",
]
