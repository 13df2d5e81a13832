"""Analyses beyond the monthly reports: surveillance, contact tracing, capacity, flow and surgical quality."""
