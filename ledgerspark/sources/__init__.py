"""Sources and sinks: stored Parquet tables, monthly CSV drops and staged clean CSV."""
