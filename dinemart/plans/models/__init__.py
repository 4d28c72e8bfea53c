"""Models trained on warehouse data. Predictions are returned alongside the held-out ground truth."""
