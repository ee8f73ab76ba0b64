"""Sinks for dated reports and incrementally updated tables."""
