"""Batch jobs that load, backfill and audit the warehouse."""
