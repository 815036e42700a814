"""Forecasting, scoring and planning models built on historical data with DataFrames and MLlib.

A job with a ``cutoff`` trains only on data available before that date, and returns the actual
outcome alongside each later prediction for backtesting.
"""
