"""Validated multi-table workflows over request batches.

A workflow takes the request queue (one row per call, ordered by ``seq``) and
the current snapshot, decides every request at once, and derives each changed
table from the same decisions.
"""
