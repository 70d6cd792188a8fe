"""Forecasting, scoring and segmentation models trained on orders and items."""
