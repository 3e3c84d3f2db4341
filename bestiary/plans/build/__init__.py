"""The warehouse build, which materializes models and runs their data quality checks."""
