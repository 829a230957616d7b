"""Incremental table updates from the feed of new and corrected transactions."""
