"""Row-level cohorts for the monthly reports: at-risk populations, cases, wait times and outcomes."""
