"""Data sources: Parquet folders, the live database over JDBC and the clinic's CSV exports."""
