"""Row-level expression builders.

These use Spark SQL expressions rather than `Column` arithmetic because a SQL literal such as 0.01
is an exact decimal, while a Python float would promote the whole expression to floating point.
"""
