"""End-to-end report pipelines. Each computes its cohorts once, then writes and archives its tables."""
