"""Fitting, tuning, backtesting and scoring a forecast model for every demand series."""
