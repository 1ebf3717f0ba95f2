"""Model training, inference and diagnostics."""
