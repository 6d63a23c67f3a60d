"""Readers and storage for input tables, run file folders, and keyed tables that support upserts."""
