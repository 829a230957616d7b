"""Readers for input tables and files, and output writers that let interrupted jobs resume."""
