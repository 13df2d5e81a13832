"""Audits of source data and report rules: duplicates, misspellings, missing records and cutoff exclusions."""
