"""Predefined jobs and reports that read from a landing directory.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write tables use
a temporary warehouse and return the data read back from it, so they act as dry runs of the jobs
that the CLI runs against a persistent warehouse. Each module has a companion ``<module>_sql.py``
with equivalent DuckDB queries, which the tests use as a reference.
"""

from datetime import datetime

# Dry runs use a fixed processing timestamp so their results are reproducible and comparable.
RUN_TIME = datetime(2025, 1, 1)
