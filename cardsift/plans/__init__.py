"""Jobs and reports, grouped by topic. Each takes a SparkSession and an input directory and returns its result.

Jobs that write files also take an `output_dir`. Where a result can be expressed in SQL, a DuckDB reference
query with the same name is stored alongside the function, and the tests compare their outputs.
"""
