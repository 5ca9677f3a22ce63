"""DataFrame operators. Each takes a DataFrame (and parameters) and returns a
DataFrame, so they chain with ``DataFrame.transform``."""
