"""Reference SQL queries that define the expected output of the jobs.

The ``sql`` folders next to the jobs contain DuckDB queries written for correctness rather than
performance. The tests compare each Spark job's output against these queries.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a reference query with the given name exists."""
    return name in _find_sql_files()


def load_plain_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining each ``$other`` placeholder as a subquery."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_plain_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
