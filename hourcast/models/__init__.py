"""Forecasting models, distributed training and versioned model storage."""
