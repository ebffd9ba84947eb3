"""The results of the ready-made queries, stated a second time as DuckDB SQL.

Each file is named after its query and says in a few lines what the query returns. The tests compare the two. The
statements expect a view for each table of the dataset, and give timestamps in UTC without a zone.
"""

from importlib.resources import files


def load_query_sql(query_name: str) -> str:
    """The complete statement for a query: its own file, after the shared definitions in `_parsed_tables.sql`."""
    return f"{_read('_parsed_tables')}SELECT * FROM (\n{_read(query_name)})"


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and not name.startswith("_")
    )


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
