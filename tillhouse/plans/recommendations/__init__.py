"""Count-based and model-based product recommenders, and their evaluation metrics."""
