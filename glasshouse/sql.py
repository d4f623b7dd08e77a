"""Reference SQL kept beside the jobs it restates.

Each ``.sql`` file next to a job module states the job's result as one
query over the tables registered as views under their own names. The test
suite runs these through DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
