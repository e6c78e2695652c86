"""Discover this package's reports and load their SQL specifications.

A report is a function `run_<name>(spark, data_dir)` that returns a DataFrame. If it can be expressed
in SQL, a DuckDB query in `<name>.sql` next to its module serves as an independent check.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import viewtally

Report = Callable[[SparkSession, str], DataFrame]

REPORT_PACKAGES = (
    "audience",
    "behaviour",
    "clients",
    "ingest",
    "models",
    "plans",
    "quality",
    "streaming",
)

_REPORT_PREFIX = "run_"


def discover_reports() -> dict[str, Report]:
    reports = {}
    for package in (
        importlib.import_module(f"{viewtally.__name__}.{name}")
        for name in REPORT_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if name.startswith(_REPORT_PREFIX):
                    reports[name.removeprefix(_REPORT_PREFIX)] = function
    return dict(sorted(reports.items()))


def load_sql_spec(report: Report) -> str | None:
    """Return the report's SQL, which queries views named after the tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(report)).with_name(
        f"{report.__name__.removeprefix(_REPORT_PREFIX)}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None
