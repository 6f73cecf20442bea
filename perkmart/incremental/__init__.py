"""Stored tables that are updated incrementally in batches instead of being rebuilt.

Every update is idempotent and can be safely replayed, even after a partial failure.
"""
