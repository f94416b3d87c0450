"""Reference DuckDB SQL that defines the expected results of some corpus queries."""

from importlib import resources


def expected_sql(name: str) -> str:
    """Load the query in `name.sql`. It runs on `documents` and `benchmark`, whose ids must be unique and non-null."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
