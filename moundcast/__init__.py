"""Forecast baseball games on Spark using only pregame data."""
