"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each ``<report>.sql`` file computes one report from the raw tables,
registered as views under their own names.  Two markers stand for the shared
CTEs in the file of that name.  ``/*clean_records*/`` gives ``cur`` (one current
row per record) and ``clean`` (``cur`` with the derived features and outlier
flags); ``/*harmonized_records*/`` gives ``cur`` and ``filled`` (``cur`` with
unified codes and no gaps).  The tests run these statements in
DuckDB and compare their rows with the Spark reports.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("clean_records", "harmonized_records")


def names() -> list[str]:
    """Report names that have reference SQL."""
    out = []
    for entry in resources.files(__name__).iterdir():
        n = entry.name
        if n.endswith(".sql") and n[:-4] not in SHARED:
            out.append(n[:-4])
    return sorted(out)


def load(name: str) -> str:
    """The full SQL statement for report ``name``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    for shared in SHARED:
        if f"/*{shared}*/" in text:
            prelude = resources.files(__name__).joinpath(f"{shared}.sql").read_text().strip()
            text = text.replace(f"/*{shared}*/", prelude)
    return text
