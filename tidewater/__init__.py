"""tidewater: retail and BI analytics on Spark.

The package is organised by what each part does:

- ``sources``   reading tables, generating rows, writing and exporting results
- ``functions`` column expressions shared by every job (money, text, dates, JSON)
- ``operators`` reusable DataFrame transforms (dedup, windows, joins, metrics, upkeep)
- ``plans``     the jobs and reports themselves, one function per result
- ``streaming`` Structured Streaming versions of the jobs that run continuously
"""

from tidewater.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
