"""Reference SQL queries that define the expected output of jobs.

Most entry points have a ``.sql`` file of the same name next to their module, in DuckDB's dialect.
The query favors clarity over scalability, and the tests compare the job's output against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS = Path(__file__).with_name("definitions.sql")


def has_plain_sql(entry_point: Callable) -> bool:
    """Check whether the entry point has a reference query. Models and estimates have none."""
    return _statement_file(entry_point).exists()


def plain_sql(entry_point: Callable) -> str:
    """Return the entry point's reference query, which reads views named after the input tables."""
    return with_definitions(_statement_file(entry_point).read_text("utf-8"))


def with_definitions(query: str) -> str:
    """Prepend the shared definitions, such as ``readings_2017``, to a query."""
    return f"{_DEFINITIONS.read_text('utf-8')}SELECT * FROM (\n{query})"


def _statement_file(entry_point: Callable) -> Path:
    return Path(inspect.getfile(entry_point)).with_name(f"{entry_point.__name__}.sql")
