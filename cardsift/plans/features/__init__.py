"""The feature table and the encoders used to build or post-process it."""
