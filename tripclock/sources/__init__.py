"""Readers for raw lines and typed tables, and writers for tables, models and exports."""
