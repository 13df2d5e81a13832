"""Predictive models for planning: risk scoring, length-of-stay prediction and intake forecasting."""
