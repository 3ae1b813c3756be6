"""DataFrame-to-DataFrame operators: cleaning, views, reports, audits and rankings.

Some reports also carry a DuckDB statement of their result (``<name>.sql``
beside these modules), used to test the Spark plans against an independent
engine over the same tables.
"""

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The DuckDB statement of report ``name``, over tables registered under their own names."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
