"""Machine learning models trained on warehouse data."""
