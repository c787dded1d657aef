"""Forecasting models and the experiments that compare them."""
