"""Risk analysis of where and when fraud occurs."""
