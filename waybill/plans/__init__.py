"""Business reports and analyses, each a DataFrame-to-DataFrame function over a table bundle.

Queries that can be stated in plain SQL also ship that statement as a ``.sql``
file beside their module, written for DuckDB over the raw tables; tests compare
each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a job, from ``waybill/plans/sql/<name>.sql``."""
    return resources.files("waybill.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_names() -> list[str]:
    folder = resources.files("waybill.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
