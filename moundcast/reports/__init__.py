"""Descriptive reports on teams, the betting market and feature quality."""
