"""Structured Streaming jobs that incrementally process files as they arrive in the input tables.

Each job reads the files added since its last run with the same output folder, writes the result and
returns. No job uses a watermark, because labels can arrive weeks after their transactions and must not be dropped.
"""
