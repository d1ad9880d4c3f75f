"""Independent DuckDB reference queries for cross-checking job results.

A job whose result can be reproduced exactly has a `sql/<job>.sql` file next to its module. The
query is plain relational SQL without the job's scalability optimizations, and the tests compare
the two results. It reads input tables as views named after the dump files, e.g. `stored_matches`.
"""

from collections.abc import Callable
from importlib.resources import files


def get_crosscheck_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(query: str) -> str:
    """Make a query self-contained by prepending `plans/sql/shared_relations.sql`."""
    shared_sql_file = files("scrimlake.plans") / "sql" / "shared_relations.sql"
    return f"{shared_sql_file.read_text('utf-8')}SELECT * FROM (\n{query})"
