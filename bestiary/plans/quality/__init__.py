"""Data quality: the check suite, violation reports, profiling and quarantine."""
