"""Ingestion jobs that parse, validate and sort the exports."""
