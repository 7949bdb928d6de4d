"""DuckDB statements of what the queries return, used to test the Spark jobs.

Each ``sql/<query>.sql`` file is a DuckDB query over views named after the tables
(``flights``, ``airlines``, ``aircrafts``, ``flight_lines``). ``{{year}}`` stands for the
year the yearly jobs use by default, and ``{{query}}`` for the statement of another query.
"""

from __future__ import annotations

import re
from importlib import resources

from contrail.plans.jobs import DEFAULT_YEAR


def oracle_queries(year: int = DEFAULT_YEAR) -> dict[str, str]:
    """Query name -> DuckDB SQL text, with the year filled in."""
    folder = resources.files("contrail.plans").joinpath("sql")
    texts = {entry.name[: -len(".sql")]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
    texts["year"] = str(int(year))

    def filled(name: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda named: filled(named[1]), texts[name])

    return {name: filled(name) for name in sorted(texts) if name != "year"}
