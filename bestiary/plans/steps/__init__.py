"""Intermediate steps of the mart build, for tracing an unexpected value back to its source."""
