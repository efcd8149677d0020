"""Test helpers for building input tables and comparing results."""
