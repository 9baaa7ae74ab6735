"""DuckDB statements that state what each month query returns.

Each ``sql/<query>.sql`` file holds the body of one query; it is appended to
``sql/month_prelude.sql``, which defines the stacked raw month (r), the raw
rows with derived measures (d), the clean month (c) and its zone join (cz)
over views named ``trip_records``, ``late_trip_records`` and
``zone_lookup``. They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "month_prelude"


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files("metered.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != _PRELUDE)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    folder = resources.files("metered.plans") / "sql"
    body = (folder / f"{name}.sql").read_text(encoding="utf-8")
    prelude = (folder / f"{_PRELUDE}.sql").read_text(encoding="utf-8")
    return f"{prelude}\n{body}"
