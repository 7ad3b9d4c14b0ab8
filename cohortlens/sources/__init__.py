"""Reading and writing: Parquet tables, landed CSV lines, catalog tables and
headed CSV exports."""
