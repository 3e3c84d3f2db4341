"""Incremental table updates from partial deliveries and the stat revision feed."""
