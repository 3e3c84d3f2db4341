"""Staging, intermediate (pivot) and mart models."""
