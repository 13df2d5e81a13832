"""Output sinks: report tables, monthly archives, incrementally updated tables and CSV files."""
