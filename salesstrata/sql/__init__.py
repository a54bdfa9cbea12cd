"""Reference SQL of the warehouse's queries, for DuckDB, used to test the jobs.

Each ``<query>.sql`` file holds the final SELECT of one query; it runs after
the shared WITH list of the layer it reads: ``warehouse.sql`` (silver and gold
over the raw feeds) or ``drops.sql`` (parsed daily drop lines).  The raw
tables are registered in DuckDB as views under their own names.
"""

from __future__ import annotations

import re
from importlib import resources

# Queries over the daily drop lines; all others read the warehouse feeds.
DROP_QUERIES = frozenset(
    {
        "ingest_sales_drops",
        "quarantine_sales_lines",
        "drop_file_audit",
        "late_drop_lines",
        "store_daily_sales",
        "late_line_share",
    }
)
# Queries over both: the warehouse and drop WITH lists plus the cleansed drop lines.
MERGE_QUERIES = frozenset({"upsert_sales_corrections"})
PRELUDES = frozenset({"warehouse", "drops", "drop_source"})


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in PRELUDES
    )


def reference_sql(name: str) -> str:
    """The complete DuckDB statement of one query."""
    if name in MERGE_QUERIES:
        drops = re.split(r"^WITH$", _text("drops"), maxsplit=1, flags=re.M)[1]
        prelude = f"{_text('warehouse').rstrip()},\n{drops.strip()},\n{_text('drop_source').strip()}"
    else:
        prelude = _text("drops" if name in DROP_QUERIES else "warehouse")
    return f"{prelude.rstrip()}\n{_text(name)}"
