"""Incremental warehouse maintenance: validated inserts, deletes, late-arriving calls and price corrections.

Every operation is idempotent and is applied atomically in a single store commit.
"""
