"""Declared rules of the target tables and the city dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared limits of the target tables: city ids of at most five characters,
# and ratings that fit decimal(3,2), i.e. strictly between -10 and 10.
CITY_ID_MAX_LENGTH = 5
RATING_LIMIT = 10

# A dimension city id: two capital letters followed by two digits.
CITY_ID_PATTERN = r"^[A-Z]{2}[0-9]{2}\z"


def rating_out_of_range(rating: Column) -> Column:
    """A non-null rating that does not fit decimal(3,2) once rounded half away from zero."""
    return rating.isNotNull() & (F.abs(F.round(rating, 2)) >= RATING_LIMIT)
