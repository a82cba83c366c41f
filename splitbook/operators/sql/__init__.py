"""DuckDB statements of the reports, used to check the Spark jobs.

``layers.sql`` rebuilds bronze, silver, the wide fact, the shares and the
debt ledger as common table expressions over the raw document tables; every
other ``<report>.sql`` file holds that report's final ``SELECT``. A report may
embed another as ``{other_report}``.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def report_selects() -> dict[str, str]:
    """Final SELECT of every report, keyed by report name."""
    folder = resources.files(__package__)
    selects = {}
    for entry in folder.iterdir():
        name = entry.name
        if name.endswith(".sql") and name != "layers.sql":
            lines = entry.read_text(encoding="utf-8").splitlines()
            selects[name[:-4]] = "\n".join(line for line in lines if not line.startswith("-- ")).strip()
    for name, sql in selects.items():
        selects[name] = re.sub(r"\{(\w+)\}", lambda m: selects[m.group(1)], sql)
    return selects


def layers() -> str:
    """The layer CTEs (a ``WITH`` clause without its final statement)."""
    return _read("layers.sql")


def oracle_queries() -> dict[str, str]:
    """Complete DuckDB statements per report."""
    prelude = layers()
    return {name: f"{prelude}\n{sql}" for name, sql in report_selects().items()}


def layer_query(cte: str, columns: str = "*") -> str:
    """A statement selecting one layer CTE (such as ``s_entries`` or ``fact``)."""
    return f"{layers()}\nSELECT {columns} FROM {cte}"
