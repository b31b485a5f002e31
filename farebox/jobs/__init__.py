"""Batch jobs: loads, exports, resumable backfills, validation and conversion."""
