"""Follow-up lists and statistics on cases, tasks and caseworkers."""
