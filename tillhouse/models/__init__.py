"""Models trained on warehouse data. Spark aggregates sales to sums or features; only coefficients are extracted."""
