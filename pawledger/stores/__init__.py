"""Copies of the shelter's tables optimized for specific access patterns, and the jobs that use them."""
