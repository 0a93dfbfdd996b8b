"""Predictive models for repeat purchases, future spend and risk.

A job with a ``cutoff`` trains only on data from before that date, and returns the actual outcomes
alongside its predictions, so every run is also a backtest.
"""
