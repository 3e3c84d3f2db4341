"""Convert CSV exports of a creature catalogue into validated, analysis-ready Spark tables."""
