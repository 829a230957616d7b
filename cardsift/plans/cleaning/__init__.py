"""Imputation of missing category codes."""
