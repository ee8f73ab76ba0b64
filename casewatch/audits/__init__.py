"""Source data quality checks and diagnostics for what the reports include or exclude."""
