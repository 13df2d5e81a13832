"""Tables updated incrementally by Structured Streaming as new records arrive.

Shelter records can be entered days or months late, so live tables never drop late data. A table's final contents
do not depend on arrival order or micro-batch boundaries.
"""
