"""The catalogue's jobs and queries, composed from the operators.

Each subpackage contains DataFrame transformations, a ``queries`` module that runs them on an input
directory, and an ``sql`` module with equivalent DuckDB reference queries for the tests.
"""
