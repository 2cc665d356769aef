"""Collect the SQL statement of every report that has one.

A query ``name`` in a library module may carry a module constant
``NAME_SQL``: a DuckDB statement over the raw tables, registered as views
under their own names, that states what the report returns. Tests run both
and compare the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from ridelens.plans import (
    approx, builders, city_ids, demand, fares, loyalty, meters, outings, quality,
)
from ridelens.sources import catalog, increments, loaders, mart, refresh
from ridelens.streaming import live

MODULES = (approx, builders, city_ids, demand, fares, loyalty, meters, outings, quality,
           catalog, increments, loaders, mart, refresh,
           live,)


def oracle_statements() -> dict[str, tuple[Callable, str]]:
    """Query name -> (query function, SQL statement)."""
    found = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                name = attr[:-len("_SQL")].lower()
                report = getattr(module, name, None)
                if callable(report):
                    found[name] = (report, value)
    return found
