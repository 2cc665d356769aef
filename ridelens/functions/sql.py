"""DuckDB text of the column helpers.

Reports carry SQL statements that state their result independently of their
Spark plans; these give those statements the same day parsing, key
normalisation and exact rounding as the Spark columns.
"""


def sql_day(col: str) -> str:
    """SQL for ``parse_day``: day-first ``d-m-yyyy`` or ISO text as a DATE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN try_strptime({col}, '%d-%m-%Y')::DATE "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)")


def sql_ratio(num: str, den: str, factor: int = 1, places: int = 2) -> str:
    """SQL for ``rounded_quotient``: factor x num / den over whole numbers, half away from zero."""
    unit = 10 ** places
    n, d = f"(CAST({num} AS HUGEINT) * {factor})", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
            f"((abs({n}) * {2 * unit} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {unit} END)")


def sql_cents(amount: str) -> str:
    """SQL for ``cents``: a two-decimal amount as whole cents."""
    return f"CAST({amount} * 100 AS HUGEINT)"


def sql_canonical_city(col: str = "city_id") -> str:
    """SQL for ``normalize_city_id``: surrounding white space removed, upper-cased."""
    return f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
