"""Profile, repair, enrich and score card transactions on Spark."""

__version__ = "0.1.0"
