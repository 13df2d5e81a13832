"""Generic DataFrame operators with no shelter-specific logic.

All operators stay exact and distributed under heavy key skew. They either pre-aggregate each key to one row
per day before sorting, so that the number of days bounds the work per task, or split the key into segments
that are processed by separate tasks.
"""
