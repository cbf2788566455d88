"""Reference SQL for validating selected corpus queries with DuckDB."""

from importlib.resources import files


def load_corpus_sql(name: str) -> str:
    """Load the reference SQL for the named query. The SQL expects the corpus tables as views."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
