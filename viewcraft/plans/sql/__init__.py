"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the input tables as views named after them and
pins the reference time to the library default, ``2024-04-01 00:00:00``.
The test suite runs these files in DuckDB and compares the results with the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_sql(name: str) -> str:
    """The full SQL of query ``name``.

    Files whose names start with ``_`` hold shared common table expressions;
    a marker ``/*name*/`` in a query file stands for the expressions of
    ``_name.sql``.
    """
    text = _text(name)
    for entry in resources.files(__name__).iterdir():
        if entry.name.startswith("_") and entry.name.endswith(".sql"):
            marker = "/*" + entry.name[1:-4] + "*/"
            if marker in text:
                text = text.replace(marker, entry.read_text().strip())
    return text


def load_all_sql() -> dict[str, str]:
    names = [
        entry.name[:-4]
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    ]
    return {name: load_sql(name) for name in sorted(names)}
