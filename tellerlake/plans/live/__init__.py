"""Marts and monitors that are updated incrementally from each bronze batch instead of being rebuilt.

Given a `table_path`, a job resumes from that table and processes the bronze files added since its last run.
Otherwise it backfills a new table, replaying all stored loads in a few batches.
"""
