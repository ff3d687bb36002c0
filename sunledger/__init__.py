"""Prepare, deliver and evaluate solar forecast backtests on Apache Spark."""

__version__ = "0.1.0"
