"""Corpus operator tests, checked against brute force, exact round trips or held-out labels."""
