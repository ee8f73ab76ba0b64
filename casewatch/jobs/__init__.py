"""Idempotent batch jobs that write reports and stored tables."""
