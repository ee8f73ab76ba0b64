"""Models trained on the case tables."""
