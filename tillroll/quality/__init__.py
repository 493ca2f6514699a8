"""Audits, constraint checks and reconciliations of the sales data."""
