"""Column expressions: missing-value tests, trip features and text parsing."""
