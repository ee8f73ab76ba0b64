"""Housekeeping reports, audits and change tracking for building cases, implemented in PySpark."""
