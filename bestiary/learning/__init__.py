"""Machine learning models that impute missing catalogue values and flag suspect ones."""
