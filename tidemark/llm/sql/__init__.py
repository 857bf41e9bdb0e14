"""Reference SQL (DuckDB) of the corpus jobs whose result SQL can state."""

from importlib.resources import files


def reference_query(name: str) -> str:
    """The statement in the file ``name``.sql of this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text()
