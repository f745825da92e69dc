"""Preprocessing, training, scoring and explainability for default-risk models."""
