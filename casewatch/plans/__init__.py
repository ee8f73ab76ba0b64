"""Shared filters and listing queries used to build the reports."""
