"""Reference SQL for validating query results with DuckDB.

Each statement is stored in the `sql` folder of its query's package and expects the operational
tables to be registered as views.
"""

from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_PACKAGES = ("plans", "quality", "analytics", "streaming", "learning")


def has_expected_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_expected_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding `${other}` statement references."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_expected_sql(ref) for ref in template.get_identifiers()}
    )


@cache
def _find_sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in _PACKAGES
        for file in files("tillhouse").joinpath(package, "sql").iterdir()
    }
