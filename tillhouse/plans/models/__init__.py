"""Product, user and demand models. Predictions are evaluated on held-out data."""
