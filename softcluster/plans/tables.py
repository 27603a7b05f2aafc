"""Loading the input tables of a folder."""

from __future__ import annotations

import os
import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _sql_file(name: str) -> str:
    return resources.files("softcluster.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """SQL stating what job ``name`` returns, from ``plans/sql/<name>.sql``.

    ``{{_fragment}}`` placeholders are replaced by the shared common table
    expressions in ``plans/sql/_fragment.sql``.
    """
    text = _sql_file(name)
    for match in sorted(set(re.findall(r"\{\{(_[a-z_]+)\}\}", text))):
        fragment = "\n".join(
            line for line in _sql_file(match).splitlines() if not line.lstrip().startswith("--")
        )
        text = text.replace("{{" + match + "}}", fragment)
    return text


def sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("softcluster.plans").joinpath("sql")
    return sorted(
        p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )
