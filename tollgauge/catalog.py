"""Registry of built-in queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tollgauge.plans import (
    audit,
    demand,
    drilldown,
    fares,
    ghosts,
    imputation,
    ingest,
    leakage,
    quality,
    revenue,
    speed,
    store,
    tips,
    trips,
    volume,
    weather,
)
from tollgauge.streaming import jobs

TOPICS = (
    audit,
    drilldown,
    ingest,
    quality,
    store,
    imputation,
    trips,
    ghosts,
    fares,
    leakage,
    revenue,
    volume,
    speed,
    demand,
    weather,
    tips,
    jobs,
)

_SQL_PACKAGES = ("tollgauge.plans", "tollgauge.streaming")


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `TOPICS` whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _list_sql_files() -> dict[str, resources.abc.Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in _SQL_PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    }


def expand_sql(template: str) -> str:
    """Replace each `{name}` placeholder in `template` with the SQL from `name.sql` as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )


def expected_sql(name: str) -> str:
    """Return the DuckDB SQL that computes a query's expected result from the input tables with the default config."""
    return expand_sql(_list_sql_files()[name].read_text())


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have an exact SQL equivalent."""
    return sorted(queries().keys() & _list_sql_files().keys())
