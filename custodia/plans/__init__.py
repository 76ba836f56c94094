"""Jobs that read the warehouse's raw inputs from a folder and run one task end to end.

Every job takes ``(spark, source_dir)`` plus optional parameters and returns a
DataFrame; jobs that publish tables also take the warehouse folder.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL, for DuckDB over the raw tables, that states what job ``name`` returns."""
    return resources.files("custodia.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
