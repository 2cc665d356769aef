"""Keys: city ids in one form, and a key for whole rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_city_id(city_id: Column | str) -> Column:
    """City id trimmed of surrounding white space and upper-cased."""
    col = F.col(city_id) if isinstance(city_id, str) else city_id
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def row_key(columns: Iterable[str]) -> Column:
    """A hash of the whole row. Hashing skips nulls, so where they stand is hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
