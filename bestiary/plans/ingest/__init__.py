"""Ingestion of CSV deliveries and exports into the raw layer."""
