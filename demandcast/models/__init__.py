"""Forecasting models: baselines, boosted trees, nearest neighbours and blends."""
