"""Feature engineering for machine learning models."""
