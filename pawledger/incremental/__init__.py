"""Tables that are updated incrementally from numbered batches instead of being rebuilt.

Each class persists its state in a folder. ``merge`` applies the next batch and ``read`` returns the table. Merges
are idempotent: an already merged batch is skipped and an interrupted one is completed, so batches are safe to rerun.
"""
