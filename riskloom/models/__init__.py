"""Model training, and storage of fitted models as plain tables."""
