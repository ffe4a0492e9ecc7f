"""Training, persistence and inference for forecasting models."""
