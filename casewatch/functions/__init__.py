"""Column expressions for text comparison, dates, exclusion rules and row-level predicates."""
