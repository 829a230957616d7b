"""Data profiling: value counts, distributions and approximate statistics."""
