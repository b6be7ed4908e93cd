"""Spark pipeline that predicts which debts should be offered a payment option each month."""

__version__ = "0.1.0"
