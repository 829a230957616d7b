"""The table for ad hoc analysis of the exports, and the full exploratory data analysis report."""
