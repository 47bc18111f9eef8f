"""Backtests and machine learning models."""
