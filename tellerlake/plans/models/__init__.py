"""Segmentation, scoring and forecasting models trained on silver data."""
