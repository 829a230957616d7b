"""MLlib models for transaction data: imputation, card segmentation and fraud classification."""
