"""Batch jobs, one module per subject area.

A module's companion ``<module>_sql.py`` holds the equivalent DuckDB SQL queries; the tests compare their results.
"""
