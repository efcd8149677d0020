"""Data quality checks on stored tables: audits, constraint validation and reconciliations."""
