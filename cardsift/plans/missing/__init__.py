"""Missing-value analysis: null counts, their sources and their association with fraud."""
