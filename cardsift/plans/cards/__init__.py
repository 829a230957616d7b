"""Card and holder relationships, transaction history features and card segmentation."""
