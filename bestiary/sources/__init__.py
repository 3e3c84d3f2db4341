"""Data I/O: declared schemas, input directories, CSV deliveries and persisted tables."""
