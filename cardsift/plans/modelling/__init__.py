"""Training data sampling and fraud model training, tuning and scoring."""
