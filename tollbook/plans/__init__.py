"""Batch jobs and reports, organized by domain.

Each job takes a SparkSession and a table source and returns a DataFrame. Jobs that also publish
tables accept an output directory; if it is omitted, they do a dry run in scratch space.
"""
